-- duplicate_project_ids: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT id, COUNT(*) AS copies, COUNT(DISTINCT (id, name, category, main_category, currency, deadline, goal,
  launched, pledged, state, backers, country, usd_pledged, usd_pledged_real, usd_goal_real)) AS versions
FROM projects GROUP BY id HAVING COUNT(*) > 1
