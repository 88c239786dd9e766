-- tokenize_lines: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT source, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position, unnest(t) AS token
FROM (SELECT source, line_no, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM text_lines)
