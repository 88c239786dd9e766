-- projects_ranked_by_goal: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT CAST(row_number() OVER (ORDER BY goal_usd DESC, id) AS BIGINT) AS position, id, goal_usd
FROM (SELECT id, COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal_usd FROM (SELECT DISTINCT * FROM projects)) ORDER BY position
