-- top_projects_by_pledged: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT id, name, main_category, category, pledged_usd FROM
  (SELECT *, CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS pledged_usd FROM (SELECT DISTINCT * FROM projects) WHERE (state = 'successful'))
WHERE pledged_usd IS NOT NULL ORDER BY pledged_usd DESC, name ASC NULLS LAST, id LIMIT 10
