-- category_success_trend: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT category, launch_year, n_projects, n_successful, success_rate,
  LAG(success_rate) OVER (PARTITION BY category ORDER BY launch_year) AS previous_success_rate,
  success_rate - LAG(success_rate) OVER (PARTITION BY category ORDER BY launch_year) AS rate_change
FROM (SELECT category, launch_year, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
             CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
      FROM (SELECT category, CAST(year(CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) AS INTEGER) AS launch_year, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects)
            WHERE category IS NOT NULL AND CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END IS NOT NULL)
      GROUP BY category, launch_year)
