-- The flat documents restricted to the declared flat columns.
SELECT _id, title, genres, plot, "cast", directors FROM movie_docs
