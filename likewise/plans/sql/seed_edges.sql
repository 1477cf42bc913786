-- Every edge touching the default title.
SELECT * FROM cosine_edges WHERE title_i = 'Kestrel Bay Lanterns' OR title_j = 'Kestrel Bay Lanterns'
