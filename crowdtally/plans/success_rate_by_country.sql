-- success_rate_by_country: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT country, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT country AS country, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects) WHERE TRUE) GROUP BY country
