-- Per generate request: best 12 candidates by best score, then cards attached and ranked.
WITH cards AS (
  SELECT b.id, b.title, d.poster, b.tagline
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title ORDER BY id) AS rn FROM movies) WHERE rn = 1) b
  JOIN (SELECT title, poster FROM (SELECT title, poster, row_number() OVER (PARTITION BY title ORDER BY _id."$oid") AS rn
        FROM movie_docs WHERE title IS NOT NULL) WHERE rn = 1) d ON b.title = d.title
),
req AS (SELECT DISTINCT ON (basket_id) * FROM baskets WHERE route = 'generate'),
kept AS (SELECT basket_id, list_filter(coalesce(titles, []), lambda x: x <> '') AS kept FROM req),
sets AS (SELECT basket_id, list_distinct(kept) AS seeds FROM kept WHERE len(kept) BETWEEN 1 AND 3),
touch AS (
  SELECT s.basket_id, s.seeds, e.* FROM sets s JOIN cosine_edges e ON list_contains(s.seeds, e.title_i)
  UNION ALL
  SELECT s.basket_id, s.seeds, e.* FROM sets s JOIN cosine_edges e ON list_contains(s.seeds, e.title_j)
                                        AND NOT list_contains(s.seeds, e.title_i)
),
one_end AS (
  SELECT basket_id, title_i, title_j, cosine_similarity,
         CASE WHEN list_contains(seeds, title_i) THEN title_j ELSE title_i END AS cand
  FROM touch WHERE NOT (list_contains(seeds, title_i) AND list_contains(seeds, title_j))
),
best AS (SELECT basket_id, cand AS title, max(cosine_similarity) AS score FROM one_end GROUP BY 1, 2),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY score DESC, title) AS r FROM best) WHERE r <= 12)
SELECT t.basket_id, (row_number() OVER (PARTITION BY t.basket_id ORDER BY t.score DESC, t.title))::INTEGER AS rank,
       c.id, t.title, c.poster, c.tagline, t.score
FROM top t JOIN cards c ON c.title = t.title
