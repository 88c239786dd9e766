-- category_goal_share: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, total_goal_usd,
  CASE WHEN SUM(total_goal_usd) OVER () <> 0 THEN CAST(total_goal_usd AS DOUBLE) * 100.0 / CAST(SUM(total_goal_usd) OVER () AS DOUBLE) END AS pct
FROM (SELECT category, CAST(SUM(COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0)) AS BIGINT) AS total_goal_usd FROM (SELECT DISTINCT * FROM projects)
      WHERE category IS NOT NULL GROUP BY category)
ORDER BY category
