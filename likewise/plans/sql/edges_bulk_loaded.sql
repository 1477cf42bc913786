-- Both loads appended, every row kept.
SELECT * FROM cosine_edges UNION ALL SELECT * FROM edge_refresh
