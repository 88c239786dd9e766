-- category_rank_within_main: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT main_category, category, n_successful,
  CAST(dense_rank() OVER (PARTITION BY main_category ORDER BY n_successful DESC) AS BIGINT) AS rank
FROM (SELECT main_category, category, COUNT(*) FILTER (WHERE (state = 'successful')) AS n_successful
      FROM (SELECT DISTINCT * FROM projects) WHERE category IS NOT NULL AND main_category IS NOT NULL GROUP BY main_category, category)
