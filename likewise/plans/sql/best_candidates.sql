-- Candidates of the default seed set with their best score over edges with exactly one seed end.
SELECT CASE WHEN title_i IN ('Kestrel Bay Lanterns', 'The Quiet Marble') THEN title_j ELSE title_i END AS title,
       max(cosine_similarity) AS score
FROM cosine_edges
WHERE (title_i IN ('Kestrel Bay Lanterns', 'The Quiet Marble')) <> (title_j IN ('Kestrel Bay Lanterns', 'The Quiet Marble'))
GROUP BY 1
