-- Status of each distinct basket request under its route's rules.
WITH cards AS (
  SELECT b.id, b.title, d.poster, b.tagline
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1) b
  JOIN (SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
        FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1) d ON b.title = d.title
),
req AS (SELECT DISTINCT ON (basket_id) * FROM baskets),
entries AS (SELECT basket_id, unnest(titles) AS t FROM req WHERE route = 'stage'),
unknown AS (SELECT DISTINCT basket_id FROM entries e WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.title = e.t)),
sized AS (
  SELECT basket_id, route,
         (CASE WHEN route = 'generate' THEN len(list_filter(coalesce(titles, []), lambda x: x <> ''))
               ELSE len(coalesce(titles, [])) END)::INTEGER AS n_titles
  FROM req
)
SELECT s.basket_id, s.route,
       CASE WHEN n_titles = 0 THEN 'empty' WHEN n_titles > 3 THEN 'too_many'
            WHEN route = 'stage' AND u.basket_id IS NOT NULL THEN 'unknown_title' ELSE 'ok' END AS status,
       n_titles
FROM sized s LEFT JOIN unknown u ON s.basket_id = u.basket_id
