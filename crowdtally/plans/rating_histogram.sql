-- rating_histogram: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT kind, CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating, COUNT(*) AS n FROM (SELECT DISTINCT * FROM ratings)
WHERE kind IS NOT NULL AND CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END IS NOT NULL GROUP BY kind, rating
