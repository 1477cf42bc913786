-- Pairs of documents with non-null, different titles.
SELECT count(*)::BIGINT AS pair_count FROM movie_docs a JOIN movie_docs b ON a.title < b.title
