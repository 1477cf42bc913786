-- One base catalog row per title (nulls form one group), the lowest id kept.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies)
WHERE rn = 1
