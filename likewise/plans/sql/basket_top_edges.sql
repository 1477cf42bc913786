-- Per basket: the 10 best edges touching its first two titles.
WITH req AS (SELECT DISTINCT ON (basket_id) * FROM baskets),
s AS (SELECT basket_id, titles[1] AS s1, titles[2] AS s2 FROM req WHERE len(coalesce(titles, [])) > 0),
hits AS (
  SELECT s.basket_id, e.title_i, e.title_j, e.cosine_similarity FROM s JOIN cosine_edges e
  ON e.title_i = s.s1 OR e.title_j = s.s1 OR e.title_i = s.s2 OR e.title_j = s.s2
)
SELECT * FROM (
  SELECT basket_id, (row_number() OVER (PARTITION BY basket_id ORDER BY cosine_similarity DESC, title_i, title_j))::INTEGER AS rank,
         title_i, title_j, cosine_similarity FROM hits
) WHERE rank <= 10
