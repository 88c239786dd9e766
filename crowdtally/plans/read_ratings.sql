-- read_ratings: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT title_id, CASE WHEN regexp_full_match(votes, '[+-]?[0-9]+') THEN TRY_CAST(votes AS BIGINT) END AS votes,
  CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating, title, year, genres, kind,
  CASE WHEN episode IS NULL OR episode = '' OR episode = 'null' THEN NULL ELSE episode END AS episode,
  title || '#' || year AS series
FROM ratings WHERE kind IS NOT NULL AND CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END IS NOT NULL
