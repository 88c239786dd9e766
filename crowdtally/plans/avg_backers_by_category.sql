-- avg_backers_by_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, COUNT(*) AS n_successful,
  CAST(SUM(b) AS DOUBLE) / COUNT(*) AS avg_backers,
  CASE WHEN SUM(b) <> 0 THEN CAST(SUM(p) AS DOUBLE) / CAST(SUM(b) AS DOUBLE) END AS usd_per_backer
FROM (SELECT category, COALESCE(CAST(floor(TRY_CAST(trim(backers) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS b, COALESCE(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)), 0) AS p
      FROM (SELECT DISTINCT * FROM projects) WHERE (state = 'successful') AND category IS NOT NULL)
GROUP BY category
