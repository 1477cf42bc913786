-- Flat document tokens: first five usable genres, cast and directors, ASCII letters and digits only.
WITH flat AS (
  SELECT _id."$oid" AS doc_id, title,
         list_transform(list_filter(coalesce(genres, []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g')))
      || list_transform(list_filter(coalesce("cast", []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g')))
      || list_transform(list_filter(coalesce(directors, []), lambda x: x IS NOT NULL AND x <> '')[1:5], lambda x: lower(regexp_replace(x, '[^A-Za-z0-9]', '', 'g'))) AS tokens
  FROM movie_docs
)
SELECT * FROM flat
