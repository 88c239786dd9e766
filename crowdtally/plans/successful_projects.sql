-- successful_projects: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT * FROM (SELECT DISTINCT * FROM projects) WHERE (state = 'successful')
