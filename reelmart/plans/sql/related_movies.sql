-- Brute force over all film pairs: films sharing c genres with n/2 <= c < n.
WITH s AS (SELECT movieid, list_sort(list_distinct(list(genre))) AS g FROM imdb_moviegenres GROUP BY movieid),
f AS (
    SELECT m.movieid, TRY_CAST(split_part(m.year, '-', 1) AS SMALLINT) AS y, s.g
    FROM imdb_movies m JOIN s ON s.movieid = m.movieid),
p AS (
    SELECT a.movieid, b.movieid AS related_movieid, b.y AS related_year,
           len(list_intersect(a.g, b.g)) AS c, len(a.g) AS n
    FROM f a JOIN f b ON a.movieid <> b.movieid
    WHERE len(a.g) >= 2),
q AS (SELECT * FROM p WHERE c >= n / 2.0 AND c < n),
k AS (SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY c DESC, related_year DESC NULLS LAST,
                                   related_movieid) AS rk FROM q),
r AS (SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY related_year DESC NULLS LAST,
                                   related_movieid) AS rk2 FROM k WHERE rk <= 10)
SELECT movieid, CAST(rk2 AS INTEGER) AS rank, related_movieid, CAST(c AS INTEGER) AS shared, related_year
FROM r
