-- Cards of the default title list.
WITH cards AS (
  SELECT b.id, b.title, d.poster, b.tagline
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1) b
  JOIN (SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
        FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1) d ON b.title = d.title
)
SELECT id, title, poster, tagline FROM cards WHERE title IN ('Kestrel Bay Lanterns', 'The Quiet Marble', 'nope')
