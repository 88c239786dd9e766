-- top_main_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, COUNT(*) AS n_successful FROM (SELECT DISTINCT * FROM projects)
WHERE (state = 'successful') AND main_category IS NOT NULL GROUP BY main_category ORDER BY n_successful DESC, main_category LIMIT 1
