-- comparable_campaigns: the rows this job returns, as DuckDB SQL over the landed tables.
WITH p AS (SELECT DISTINCT id, category, state, COALESCE(CAST(floor(TRY_CAST(trim(usd_goal_real) AS DECIMAL(38,10)) + 0.5) AS BIGINT), 0) AS goal_usd
           FROM projects WHERE category IS NOT NULL),
  peers AS (SELECT l.id, e.state, e.goal_usd FROM p l JOIN p e ON e.category = l.category AND e.state IN ('successful', 'failed') WHERE l.state = 'live'
            QUALIFY row_number() OVER (PARTITION BY l.id ORDER BY abs(e.goal_usd - l.goal_usd), e.id) <= 20)
SELECT l.id, l.category, l.goal_usd, count(e.id) AS n_peers, count(e.id) FILTER (e.state = 'successful') AS n_successful,
  count(e.id) FILTER (e.state = 'successful') / NULLIF(count(e.id), 0) AS success_rate, min(e.goal_usd) AS min_peer_goal_usd, max(e.goal_usd) AS max_peer_goal_usd
FROM p l LEFT JOIN peers e ON e.id = l.id WHERE l.state = 'live' GROUP BY ALL
