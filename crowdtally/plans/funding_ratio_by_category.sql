-- funding_ratio_by_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, pledged_usd, goal_usd,
  CASE WHEN goal_usd <> 0 THEN CAST(pledged_usd AS DOUBLE) / CAST(goal_usd AS DOUBLE) END AS funding_ratio
FROM (SELECT category, CAST(SUM(COALESCE(CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))) AS DECIMAL(22,2)) AS pledged_usd,
             CAST(SUM(COALESCE(CAST(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))) AS DECIMAL(22,2)) AS goal_usd
      FROM (SELECT DISTINCT * FROM projects) WHERE category IS NOT NULL GROUP BY category)
