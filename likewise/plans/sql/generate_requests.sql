-- Per generate request: the cursor-scan candidates with cards attached, ranked.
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
scan AS (
  SELECT *, row_number() OVER (PARTITION BY basket_id ORDER BY cosine_similarity DESC, title_i, title_j) AS pos,
         row_number() OVER (PARTITION BY basket_id, cand ORDER BY cosine_similarity DESC, title_i, title_j) AS seen
  FROM one_end
),
counted AS (
  SELECT *, sum(CASE WHEN seen = 1 THEN 1 ELSE 0 END) OVER (PARTITION BY basket_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS n_cand
  FROM scan
),
stop AS (SELECT basket_id, min(pos) AS stop_pos FROM counted WHERE n_cand = 12 GROUP BY basket_id),
final AS (
  SELECT c.basket_id, c.cand AS title, min(c.cosine_similarity) AS score
  FROM counted c LEFT JOIN stop s ON c.basket_id = s.basket_id
  WHERE s.stop_pos IS NULL OR c.pos <= s.stop_pos
  GROUP BY 1, 2
)
SELECT f.basket_id, (row_number() OVER (PARTITION BY f.basket_id ORDER BY f.score DESC, f.title))::INTEGER AS rank,
       c.id, f.title, c.poster, c.tagline, f.score
FROM final f JOIN cards c ON c.title = f.title
