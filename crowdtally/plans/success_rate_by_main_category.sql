-- success_rate_by_main_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT main_category AS main_category, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects) WHERE main_category IS NOT NULL) GROUP BY main_category
