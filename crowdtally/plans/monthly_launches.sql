-- monthly_launches: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT month, COUNT(*) AS n_launched, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(SUM(p) AS DECIMAL(22,2)) AS pledged_usd
FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) AS DATE) AS month, (state = 'successful') AS ok, COALESCE(CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS p FROM (SELECT DISTINCT * FROM projects))
WHERE month IS NOT NULL GROUP BY month
