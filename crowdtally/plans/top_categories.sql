-- top_categories: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, COUNT(*) AS n_successful FROM (SELECT DISTINCT * FROM projects)
WHERE (state = 'successful') AND category IS NOT NULL GROUP BY category ORDER BY n_successful DESC, category LIMIT 3
