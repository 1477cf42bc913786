-- Rows, distinct rows, title rows and distinct titles before and after dedup by title.
WITH m AS (SELECT (SELECT count(*) FROM movies) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM movies)) AS dr,
                  (SELECT count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) FROM movies) AS dt),
     d AS (SELECT (SELECT count(*) FROM movie_docs) AS r, (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_docs)) AS dr,
                  (SELECT count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) FROM movie_docs) AS dt)
SELECT 'movies' AS dataset, 'before' AS stage, r::BIGINT AS rows, dr::BIGINT AS distinct_rows, r::BIGINT AS title_rows, dt::BIGINT AS distinct_titles FROM m
UNION ALL SELECT 'movies', 'after', dt, dt, dt, dt FROM m
UNION ALL SELECT 'movie_docs', 'before', r, dr, r, dt FROM d
UNION ALL SELECT 'movie_docs', 'after', dt, dt, dt, dt FROM d
