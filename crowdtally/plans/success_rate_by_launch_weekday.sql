-- success_rate_by_launch_weekday: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT launch_weekday, weekday_name, COUNT(*) AS n_projects,
  COUNT(*) FILTER (WHERE ok) AS n_successful, CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT CAST(isodow(CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) AS INTEGER) AS launch_weekday, dayname(CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) AS weekday_name, (state = 'successful') AS ok
      FROM (SELECT DISTINCT * FROM projects) WHERE CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END IS NOT NULL)
GROUP BY launch_weekday, weekday_name
