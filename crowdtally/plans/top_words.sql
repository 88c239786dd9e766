-- top_words: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM
  (SELECT word, COUNT(*) AS n FROM (SELECT source, line_no, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) WHERE word <> '' GROUP BY word ORDER BY n DESC, word LIMIT 50)
ORDER BY rank
