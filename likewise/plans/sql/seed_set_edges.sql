-- Every edge touching a title of the default seed set.
SELECT * FROM cosine_edges
WHERE title_i IN ('Kestrel Bay Lanterns', 'The Quiet Marble') OR title_j IN ('Kestrel Bay Lanterns', 'The Quiet Marble')
