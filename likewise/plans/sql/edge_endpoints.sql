-- Each edge once per endpoint.
SELECT title_i AS title, title_j AS other_title, cosine_similarity FROM cosine_edges
UNION ALL
SELECT title_j, title_i, cosine_similarity FROM cosine_edges
