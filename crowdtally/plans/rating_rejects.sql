-- rating_rejects: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT * FROM ratings WHERE kind IS NULL OR CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END IS NULL
