-- The 20 best neighbours of every title, from the stored pairs with the refreshed ones in their place.
WITH folded AS (
  SELECT * FROM cosine_edges c
  WHERE NOT EXISTS (SELECT 1 FROM edge_refresh r WHERE r.title_i = c.title_i AND r.title_j = c.title_j)
  UNION ALL
  SELECT * FROM edge_refresh
),
ends AS (
  SELECT title_i AS seed_title, title_j AS title, cosine_similarity FROM folded WHERE title_i <> title_j
  UNION ALL
  SELECT title_j, title_i, cosine_similarity FROM folded WHERE title_i <> title_j
)
SELECT seed_title, row_number() OVER (PARTITION BY seed_title ORDER BY cosine_similarity DESC, title)::INTEGER AS rank, title, cosine_similarity
FROM ends QUALIFY rank <= 20
