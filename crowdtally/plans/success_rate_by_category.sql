-- success_rate_by_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT category AS category, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects) WHERE category IS NOT NULL) GROUP BY category
