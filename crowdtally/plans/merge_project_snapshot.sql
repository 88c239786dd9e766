-- merge_project_snapshot: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT id, name, category, main_category, currency, deadline, goal, launched, pledged, state, backers, country, usd_pledged, usd_pledged_real, usd_goal_real FROM (SELECT * FROM (SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS category, f[4] AS main_category, f[5] AS currency, f[6] AS deadline, f[7] AS goal, f[8] AS launched, f[9] AS pledged, f[10] AS state, f[11] AS backers, f[12] AS country, f[13] AS usd_pledged, f[14] AS usd_pledged_real, f[15] AS usd_goal_real FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) WHERE kind = 'accepted') QUALIFY row_number() OVER (PARTITION BY id ORDER BY file DESC, line_no DESC) = 1)
UNION ALL
SELECT * FROM (SELECT DISTINCT * FROM projects) WHERE id NOT IN (SELECT id FROM (SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS category, f[4] AS main_category, f[5] AS currency, f[6] AS deadline, f[7] AS goal, f[8] AS launched, f[9] AS pledged, f[10] AS state, f[11] AS backers, f[12] AS country, f[13] AS usd_pledged, f[14] AS usd_pledged_real, f[15] AS usd_goal_real FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) WHERE kind = 'accepted'))
