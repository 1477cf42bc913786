-- Base rows matched to documents on exact title, no deduplication.
SELECT m.id, d._id."$oid" AS doc_id, m.title
FROM movies m JOIN movie_docs d ON m.title = d.title
