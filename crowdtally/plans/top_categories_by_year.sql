-- top_categories_by_year: the rows this job returns, as DuckDB SQL over the landed tables.
SELECT launch_year, rank, category, n_successful FROM
  (SELECT launch_year, category, n_successful,
          CAST(row_number() OVER (PARTITION BY launch_year ORDER BY n_successful DESC, category) AS BIGINT) AS rank
   FROM (SELECT CAST(year(CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END) AS INTEGER) AS launch_year, category, COUNT(*) AS n_successful
         FROM (SELECT DISTINCT * FROM projects) WHERE (state = 'successful') AND category IS NOT NULL AND CASE WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(split_part(launched, ' ', 1), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN CAST(try_strptime(split_part(launched, ' ', 1), '%d-%m-%Y') AS DATE) END IS NOT NULL
         GROUP BY launch_year, category))
WHERE rank <= 3
