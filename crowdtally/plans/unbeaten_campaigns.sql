-- unbeaten_campaigns: the rows this job returns, as DuckDB SQL over the landed tables.
WITH dates AS (SELECT DISTINCT id, name, main_category,
    COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal_usd,
    COALESCE(CAST(floor(TRY_CAST(trim(usd_pledged_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS pledged_usd,
    list_transform([deadline, launched], lambda d: CASE
      WHEN regexp_full_match(split_part(d, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(d, ' ', 1), '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(split_part(d, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(d, ' ', 1), '%d-%m-%Y') AS DATE) END) AS d
    FROM projects WHERE state = 'successful' AND main_category IS NOT NULL),
  p AS (SELECT * EXCLUDE d, d[1] - d[2] AS days FROM dates WHERE d[1] >= d[2])
SELECT id, name, main_category, goal_usd, pledged_usd, days FROM p a WHERE NOT EXISTS (
  SELECT 1 FROM p b WHERE b.main_category = a.main_category AND b.goal_usd >= a.goal_usd AND b.pledged_usd >= a.pledged_usd AND b.days <= a.days
    AND (b.goal_usd > a.goal_usd OR b.pledged_usd > a.pledged_usd OR b.days < a.days))
