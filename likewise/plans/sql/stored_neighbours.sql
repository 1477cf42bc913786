-- The 20 best other ends of the default seed title.
SELECT (row_number() OVER (ORDER BY cosine_similarity DESC, title))::INTEGER AS rank, title, cosine_similarity
FROM (SELECT CASE WHEN title_i = 'Kestrel Bay Lanterns' THEN title_j ELSE title_i END AS title, cosine_similarity
      FROM cosine_edges WHERE title_i = 'Kestrel Bay Lanterns' OR title_j = 'Kestrel Bay Lanterns')
ORDER BY cosine_similarity DESC, title
LIMIT 20
