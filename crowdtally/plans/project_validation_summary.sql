-- project_validation_summary: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT 'state_not_canonical' AS "check", COUNT(*) FILTER (WHERE state IS NULL OR state NOT IN ('successful', 'failed', 'canceled', 'live', 'suspended', 'undefined')) AS n_rows FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'goal_unparseable', COUNT(*) FILTER (WHERE TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'backers_unparseable', COUNT(*) FILTER (WHERE TRY_CAST(trim(backers) AS DECIMAL(38,10)) IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'deadline_unparseable', COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(deadline, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(deadline, ' ', 1), '%d-%m-%Y') AS DATE) END) IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'launched_unparseable', COUNT(*) FILTER (WHERE (CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'category_null', COUNT(*) FILTER (WHERE category IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'main_category_null', COUNT(*) FILTER (WHERE main_category IS NULL) FROM (SELECT DISTINCT * FROM projects)
UNION ALL SELECT 'duplicate_row', (SELECT COUNT(*) FROM projects) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM projects))
