-- The base catalog unchanged.
SELECT * FROM movies
