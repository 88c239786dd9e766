-- backers_by_main_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, CAST(SUM(COALESCE(CAST(floor(TRY_CAST(trim(backers) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0)) AS BIGINT) AS total_backers FROM (SELECT DISTINCT * FROM projects)
WHERE main_category IS NOT NULL GROUP BY main_category ORDER BY total_backers DESC, main_category
