-- cumulative_pledged_by_month: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, month, month_pledged_usd,
  CAST(SUM(month_pledged_usd) OVER (PARTITION BY main_category ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS cumulative_pledged_usd
FROM (SELECT main_category, month, CAST(SUM(p) AS DECIMAL(22,2)) AS month_pledged_usd FROM
        (SELECT main_category, CAST(date_trunc('month', CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END) AS DATE) AS month, COALESCE(CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2))) AS p
         FROM (SELECT DISTINCT * FROM projects) WHERE (state = 'successful') AND main_category IS NOT NULL)
      WHERE month IS NOT NULL GROUP BY main_category, month)
