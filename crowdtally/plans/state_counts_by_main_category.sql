-- state_counts_by_main_category: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, COUNT(*) FILTER (WHERE state = 'successful') AS successful, COUNT(*) FILTER (WHERE state = 'failed') AS failed, COUNT(*) FILTER (WHERE state = 'canceled') AS canceled, COUNT(*) FILTER (WHERE state = 'live') AS live, COUNT(*) FILTER (WHERE state = 'suspended') AS suspended, COUNT(*) FILTER (WHERE state = 'undefined') AS undefined, COUNT(*) FILTER (WHERE state IS NULL OR state NOT IN ('successful', 'failed', 'canceled', 'live', 'suspended', 'undefined')) AS n_other FROM (SELECT DISTINCT * FROM projects) WHERE main_category IS NOT NULL GROUP BY main_category
