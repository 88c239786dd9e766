-- top_projects_by_goal: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT id, name, COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal_usd FROM (SELECT DISTINCT * FROM projects)
WHERE (state = 'successful') ORDER BY goal_usd DESC, name ASC NULLS LAST, id LIMIT 10
