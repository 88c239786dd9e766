-- word_count: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT word, COUNT(*) AS n FROM (SELECT source, line_no, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines) GROUP BY word
