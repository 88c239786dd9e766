-- success_profiles: the rows this job returns, as DuckDB SQL over the landed tables.
WITH p AS (
  SELECT main_category, country, CASE WHEN goal > 0 THEN length(CAST(goal AS VARCHAR)) ELSE 0 END AS goal_band,
    COALESCE((deadline - launch) // 30, 0) AS duration_bucket, COALESCE(state = 'successful', FALSE) AS ok
  FROM (SELECT DISTINCT id, main_category, country, state, COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal,
    CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END AS launch,
    CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END AS deadline
    FROM projects WHERE main_category IS NOT NULL AND country IS NOT NULL)),
everything AS (SELECT COUNT(*) AS n, AVG(CAST(ok AS INTEGER)) AS rate FROM p)
SELECT main_category, country, goal_band, duration_bucket, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate,
  CASE WHEN (SELECT rate FROM everything) > 0 THEN CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) / (SELECT rate FROM everything) END AS lift
FROM p GROUP BY CUBE (main_category, country, goal_band, duration_bucket)
HAVING GROUPING(main_category) + GROUPING(country) + GROUPING(goal_band) + GROUPING(duration_bucket) <= 2
  AND 100 * COUNT(*) >= (SELECT n FROM everything)
