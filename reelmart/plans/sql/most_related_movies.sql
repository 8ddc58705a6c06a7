-- Brute force over all film pairs: candidates whose genre set contains the film's.
WITH s AS (SELECT movieid, list_sort(list_distinct(list(genre))) AS g FROM imdb_moviegenres GROUP BY movieid),
f AS (
    SELECT m.movieid, TRY_CAST(split_part(m.year, '-', 1) AS SMALLINT) AS y, s.g
    FROM imdb_movies m JOIN s ON s.movieid = m.movieid),
p AS (
    SELECT a.movieid, b.movieid AS related_movieid, b.y AS related_year
    FROM f a JOIN f b ON a.movieid <> b.movieid AND list_has_all(b.g, a.g)),
r AS (SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY related_year DESC NULLS LAST, related_movieid) AS rk
      FROM p)
SELECT movieid, CAST(rk AS INTEGER) AS rank, related_movieid, related_year FROM r WHERE rk <= 10
