-- The 10 best edges touching either default seed title.
SELECT (row_number() OVER (ORDER BY cosine_similarity DESC, title_i, title_j))::INTEGER AS rank, title_i, title_j, cosine_similarity
FROM cosine_edges
WHERE title_i IN ('Kestrel Bay Lanterns', 'The Quiet Marble') OR title_j IN ('Kestrel Bay Lanterns', 'The Quiet Marble')
ORDER BY cosine_similarity DESC, title_i, title_j
LIMIT 10
