-- pledged_by_currency: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT currency, COUNT(*) AS n_projects,
  CAST(SUM(COALESCE(CAST(CAST(floor(TRY_CAST(trim(pledged) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))) AS DECIMAL(22,2)) AS pledged_local,
  CAST(SUM(COALESCE(CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)))) AS DECIMAL(22,2)) AS pledged_usd
FROM (SELECT DISTINCT * FROM projects) GROUP BY currency
