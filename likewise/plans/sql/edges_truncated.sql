-- No rows, the pair table's columns.
SELECT * FROM cosine_edges WHERE false
