-- The flat documents unchanged.
SELECT * FROM movie_docs
