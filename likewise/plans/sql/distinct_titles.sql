-- Distinct titles per catalog table, null counted as one value when present.
SELECT 'movies' AS dataset, (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_titles FROM movies
UNION ALL
SELECT 'credits', (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT FROM credits
UNION ALL
SELECT 'movie_docs', (count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END))::BIGINT FROM movie_docs
