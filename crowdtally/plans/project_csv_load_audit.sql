-- project_csv_load_audit: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT file, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE kind = 'header') AS n_header,
  COUNT(*) FILTER (WHERE kind = 'empty') AS n_empty, COUNT(*) FILTER (WHERE kind = 'accepted') AS n_accepted,
  COUNT(*) FILTER (WHERE kind = 'rejected') AS n_rejected,
  COUNT(DISTINCT CASE WHEN kind = 'accepted' THEN CAST(f[1] AS BIGINT) END) AS n_ids
FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) GROUP BY file
