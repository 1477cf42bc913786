-- Deduplicated base catalog joined to each title's first document poster.
WITH base AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1
), donor AS (
  SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
                             FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1
)
SELECT base.*, donor.poster FROM base JOIN donor ON base.title = donor.title
