-- project_launch_context: the rows this job returns, as DuckDB SQL over the landed tables.
WITH p AS (
  SELECT DISTINCT id, category, state,
    CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END AS launch,
    CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END AS deadline
  FROM projects WHERE category IS NOT NULL)
SELECT a.id, a.category,
  COUNT(*) FILTER (WHERE b.launch <= a.launch AND b.deadline >= a.launch) AS n_running,
  COUNT(*) FILTER (WHERE b.deadline < a.launch) AS n_ended,
  COUNT(*) FILTER (WHERE b.deadline < a.launch AND b.state = 'successful') AS n_ended_successful,
  CASE WHEN n_ended > 0 THEN CAST(n_ended_successful AS DOUBLE) / n_ended END AS ended_success_rate
FROM p a LEFT JOIN p b ON a.category = b.category AND a.id <> b.id
WHERE a.launch IS NOT NULL GROUP BY a.id, a.category
