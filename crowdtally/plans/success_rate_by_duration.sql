-- success_rate_by_duration: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT duration_bucket, COUNT(*) AS n_projects, COUNT(*) FILTER (WHERE ok) AS n_successful,
  CAST(COUNT(*) FILTER (WHERE ok) AS DOUBLE) / COUNT(*) AS success_rate
FROM (SELECT COALESCE(CAST(((CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END) - (CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END)) // 30 AS BIGINT), 0) AS duration_bucket, (state = 'successful') AS ok FROM (SELECT DISTINCT * FROM projects) WHERE TRUE) GROUP BY duration_bucket
