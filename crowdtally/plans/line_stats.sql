-- line_stats: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT source, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE value = '') AS n_empty,
  COUNT(*) FILTER (WHERE value <> '' AND rtrim(value, ' ') = '') AS n_blank,
  CAST(SUM(len(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END)) AS BIGINT) AS n_tokens, CAST(MAX(length(value)) AS INTEGER) AS max_chars
FROM text_lines GROUP BY source
