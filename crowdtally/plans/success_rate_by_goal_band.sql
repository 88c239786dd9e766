-- success_rate_by_goal_band: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT goal_band, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT CAST(CASE WHEN COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) > 0 THEN length(CAST(COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS VARCHAR)) ELSE 0 END AS BIGINT) AS goal_band, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects) WHERE TRUE) GROUP BY goal_band
