-- Stage route answers: status, missing titles in request order, card ids when ok.
WITH cards AS (
  SELECT b.id, b.title, d.poster, b.tagline
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1) b
  JOIN (SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
        FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1) d ON b.title = d.title
),
req AS (SELECT DISTINCT ON (basket_id) * FROM baskets WHERE route = 'stage'),
entries AS (SELECT basket_id, unnest(titles) AS title, unnest(range(1, len(titles) + 1)) AS pos FROM req),
unknown AS (
  SELECT basket_id, string_agg(title, ',' ORDER BY pos) AS missing FROM entries e
  WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.title = e.title) GROUP BY basket_id
),
status AS (
  SELECT r.basket_id,
         CASE WHEN len(coalesce(r.titles, [])) = 0 THEN 'empty' WHEN len(r.titles) > 3 THEN 'too_many'
              WHEN u.basket_id IS NOT NULL THEN 'unknown_title' ELSE 'ok' END AS status,
         u.missing
  FROM req r LEFT JOIN unknown u ON r.basket_id = u.basket_id
),
ids AS (
  SELECT e.basket_id, list_sort(list(DISTINCT c.id)) AS ids FROM entries e JOIN cards c ON c.title = e.title GROUP BY e.basket_id
)
SELECT s.basket_id, s.status, CASE WHEN s.status = 'unknown_title' THEN s.missing END AS missing,
       CASE WHEN s.status = 'ok' THEN coalesce(i.ids, []) ELSE []::BIGINT[] END AS card_ids
FROM status s LEFT JOIN ids i ON s.basket_id = i.basket_id
