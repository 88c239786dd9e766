-- project_version_history: the rows this job returns, as DuckDB SQL over the landed tables.
WITH r AS (SELECT DISTINCT NULL AS file, NULL AS line_no, id, NULLIF(name, '') AS name, NULLIF(category, '') AS category, NULLIF(main_category, '') AS main_category, NULLIF(currency, '') AS currency, NULLIF(deadline, '') AS deadline, NULLIF(goal, '') AS goal, NULLIF(launched, '') AS launched, NULLIF(pledged, '') AS pledged, NULLIF(state, '') AS state, NULLIF(backers, '') AS backers, NULLIF(country, '') AS country, NULLIF(usd_pledged, '') AS usd_pledged, NULLIF(usd_pledged_real, '') AS usd_pledged_real, NULLIF(usd_goal_real, '') AS usd_goal_real FROM projects
  UNION ALL SELECT * FROM (SELECT file, line_no, CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS category, f[4] AS main_category, f[5] AS currency, f[6] AS deadline, f[7] AS goal, f[8] AS launched, f[9] AS pledged, f[10] AS state, f[11] AS backers, f[12] AS country, f[13] AS usd_pledged, f[14] AS usd_pledged_real, f[15] AS usd_goal_real FROM (SELECT file, line_no, value,
       CASE WHEN value = 'id,name,category,main_category,currency,deadline,goal,launched,pledged,state,backers,country,usd_pledged,usd_pledged_real,usd_goal_real' THEN 'header'
            WHEN value = '' THEN 'empty'
            WHEN regexp_full_match(value, '("(?:[^"]|"")*"|[^,"]*)(,("(?:[^"]|"")*"|[^,"]*)){14}')
                 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL THEN 'accepted'
            ELSE 'rejected' END AS kind, f
   FROM (SELECT file, line_no, value,
                list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                               lambda x: NULLIF(CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f
         FROM project_csv)) WHERE kind = 'accepted')),
  d AS (SELECT *, row_number() OVER w AS place, list_filter([
      CASE WHEN name IS DISTINCT FROM lag(name) OVER w THEN 'name' END,
      CASE WHEN category IS DISTINCT FROM lag(category) OVER w THEN 'category' END,
      CASE WHEN main_category IS DISTINCT FROM lag(main_category) OVER w THEN 'main_category' END,
      CASE WHEN currency IS DISTINCT FROM lag(currency) OVER w THEN 'currency' END,
      CASE WHEN deadline IS DISTINCT FROM lag(deadline) OVER w THEN 'deadline' END,
      CASE WHEN goal IS DISTINCT FROM lag(goal) OVER w THEN 'goal' END,
      CASE WHEN launched IS DISTINCT FROM lag(launched) OVER w THEN 'launched' END,
      CASE WHEN pledged IS DISTINCT FROM lag(pledged) OVER w THEN 'pledged' END,
      CASE WHEN state IS DISTINCT FROM lag(state) OVER w THEN 'state' END,
      CASE WHEN backers IS DISTINCT FROM lag(backers) OVER w THEN 'backers' END,
      CASE WHEN country IS DISTINCT FROM lag(country) OVER w THEN 'country' END,
      CASE WHEN usd_pledged IS DISTINCT FROM lag(usd_pledged) OVER w THEN 'usd_pledged' END,
      CASE WHEN usd_pledged_real IS DISTINCT FROM lag(usd_pledged_real) OVER w THEN 'usd_pledged_real' END,
      CASE WHEN usd_goal_real IS DISTINCT FROM lag(usd_goal_real) OVER w THEN 'usd_goal_real' END], lambda c: c IS NOT NULL) AS differs
    FROM r WINDOW w AS (PARTITION BY id ORDER BY file NULLS FIRST, line_no NULLS FIRST))
SELECT id, row_number() OVER v AS version, file, line_no, lead(id) OVER v IS NULL AS is_current,
  CASE WHEN row_number() OVER v > 1 THEN array_to_string(differs, ',') END AS changed, name, category, main_category, currency, deadline, goal, launched, pledged, state, backers, country, usd_pledged, usd_pledged_real, usd_goal_real
FROM d WHERE place = 1 OR len(differs) > 0 WINDOW v AS (PARTITION BY id ORDER BY place)
