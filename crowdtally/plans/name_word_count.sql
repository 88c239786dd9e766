-- name_word_count: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT successful, word, COUNT(*) AS n FROM
  (SELECT COALESCE((state = 'successful'), FALSE) AS successful, unnest(CASE WHEN name = '' THEN [''] WHEN rtrim(name, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(name, ' '), ' ') END) AS word FROM (SELECT DISTINCT * FROM projects) WHERE name IS NOT NULL)
GROUP BY successful, word
