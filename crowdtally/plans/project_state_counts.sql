-- project_state_counts: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT state, COUNT(*) AS n FROM (SELECT DISTINCT * FROM projects) GROUP BY state ORDER BY n DESC, state
