-- top_projects_per_main_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, rank, id, name, pledged_usd FROM
  (SELECT main_category, id, name, pledged_usd,
          CAST(row_number() OVER (PARTITION BY main_category ORDER BY pledged_usd DESC, name ASC NULLS LAST, id) AS BIGINT) AS rank
   FROM (SELECT main_category, id, name, CAST(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) * 100 + 0.5) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS pledged_usd FROM (SELECT DISTINCT * FROM projects)
         WHERE (state = 'successful') AND main_category IS NOT NULL)
   WHERE pledged_usd IS NOT NULL)
WHERE rank <= 3
