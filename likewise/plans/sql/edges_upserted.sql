-- Stored rows whose pair key is absent from the refresh, plus every refresh row.
SELECT * FROM cosine_edges c
WHERE NOT EXISTS (SELECT 1 FROM edge_refresh r WHERE r.title_i = c.title_i AND r.title_j = c.title_j)
UNION ALL
SELECT * FROM edge_refresh
