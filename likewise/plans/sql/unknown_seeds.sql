-- Requested entries that no card carries, with their 1-based positions.
WITH cards AS (
  SELECT b.id, b.title, d.poster, b.tagline
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1) b
  JOIN (SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
        FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1) d ON b.title = d.title
),
req AS (SELECT DISTINCT ON (basket_id) * FROM baskets),
entries AS (SELECT basket_id, unnest(titles) AS title, unnest(range(1, len(titles) + 1)) AS pos FROM req)
SELECT basket_id, pos::INTEGER AS pos, title FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.title = e.title)
