-- Flat document pairs sharing a token, scored by the dot product of term counts.
WITH flat AS (
  SELECT _id."$oid" AS doc_id, title,
         list_transform(list_filter(coalesce(genres, []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g')))
      || list_transform(list_filter(coalesce("cast", []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g')))
      || list_transform(list_filter(coalesce(directors, []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g'))) AS tokens
  FROM movie_docs
),
p AS (SELECT doc_id, title, tok, count(*) AS tf FROM (SELECT doc_id, title, unnest(tokens) AS tok FROM flat WHERE title IS NOT NULL) GROUP BY ALL)
SELECT a.doc_id AS doc_i, a.title AS title_i, b.doc_id AS doc_j, b.title AS title_j, sum(a.tf * b.tf)::DOUBLE AS score
FROM p a JOIN p b ON a.tok = b.tok AND a.title < b.title
GROUP BY ALL
