-- project_csv_rejects: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT file, line_no, value,
  CASE WHEN (length(value) - length(replace(value, '"', ''))) % 2 = 1 THEN 'unclosed quote'
       WHEN NOT regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}') AND len(string_split(value, ',')) < 15 THEN 'too few fields'
       WHEN NOT regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}') THEN 'too many fields'
       ELSE 'id not a whole number' END AS reason
FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) WHERE kind = 'rejected'
