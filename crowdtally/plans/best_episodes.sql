-- best_episodes: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT series, title_id, episode, rating AS best_rating FROM (SELECT title_id, title || '#' || year AS series, title, year, episode, CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END AS rating
   FROM (SELECT DISTINCT * FROM ratings)
   WHERE kind = 'TV_SERIES' AND episode IS NOT NULL AND episode <> '' AND episode <> 'null'
     AND CASE WHEN isfinite(TRY_CAST(trim(rating) AS DOUBLE)) THEN TRY_CAST(trim(rating) AS DOUBLE) END IS NOT NULL)
QUALIFY rating = MAX(rating) OVER (PARTITION BY series)
