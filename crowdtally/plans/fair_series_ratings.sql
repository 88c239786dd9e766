-- fair_series_ratings: the rows this job returns, as DuckDB SQL over the landed tables.
WITH e AS (SELECT DISTINCT title_id, title || '#' || year AS series, TRY_CAST(trim(rating) AS DOUBLE) AS rating FROM ratings
           WHERE kind = 'TV_SERIES' AND episode IS NOT NULL AND episode NOT IN ('', 'null') AND isfinite(TRY_CAST(trim(rating) AS DOUBLE))),
  s AS (SELECT series, count(*) AS n_episodes, avg(rating) AS avg_rating, var_pop(rating) * count(*) AS squares FROM e GROUP BY series),
  g AS (SELECT avg(avg_rating) AS m, COALESCE(sum(squares) / NULLIF(sum(n_episodes) - count(*), 0), 0) AS v,
          greatest(COALESCE(var_samp(avg_rating), 0) - COALESCE(sum(squares) / NULLIF(sum(n_episodes) - count(*), 0), 0) * avg(1 / n_episodes), 0) AS t FROM s)
SELECT series, n_episodes, avg_rating, CASE WHEN t = 0 AND v = 0 THEN avg_rating ELSE m + (avg_rating - m) * t / (t + v / n_episodes) END AS fair_rating FROM s, g
