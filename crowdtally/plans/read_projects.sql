-- read_projects: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT file,
  line_no,
  id,
  name,
  category,
  main_category,
  currency,
  CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END AS deadline,
  CAST(CAST(floor(TRY_CAST(trim(goal) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS goal,
  CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END AS launched,
  CAST(CAST(floor(TRY_CAST(trim(pledged) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS pledged,
  state,
  COALESCE(CAST(floor(TRY_CAST(trim(backers) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS backers,
  country,
  CAST(CAST(floor(TRY_CAST(trim(usd_pledged) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS usd_pledged,
  CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS usd_pledged_real,
  CAST(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS usd_goal_real
FROM (SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS category, f[4] AS main_category, f[5] AS currency, f[6] AS deadline, f[7] AS goal, f[8] AS launched, f[9] AS pledged, f[10] AS state, f[11] AS backers, f[12] AS country, f[13] AS usd_pledged, f[14] AS usd_pledged_real, f[15] AS usd_goal_real FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) WHERE kind = 'accepted')
