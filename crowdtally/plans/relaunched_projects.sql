-- relaunched_projects: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT id, name, main_category, attempt, state, goal_usd, previous_id, previous_state, previous_goal_usd
FROM (SELECT *, row_number() OVER w AS attempt, lag(id) OVER w AS previous_id, lag(state) OVER w AS previous_state, lag(goal_usd) OVER w AS previous_goal_usd
  FROM (SELECT DISTINCT id, name, main_category, state, COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal_usd,
    CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END AS launch
    FROM projects WHERE name IS NOT NULL AND main_category IS NOT NULL)
  WHERE launch IS NOT NULL WINDOW w AS (PARTITION BY name, main_category ORDER BY launch, id))
WHERE previous_state IN ('failed', 'canceled')
