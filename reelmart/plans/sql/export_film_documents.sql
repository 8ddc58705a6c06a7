-- Documents of the 400 newest films of the country with the most rows; related lists by brute force.
WITH c AS (
    SELECT country FROM imdb_moviecountries GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
f0 AS (
    SELECT * FROM imdb_movies
    WHERE movieid IN (SELECT movieid FROM imdb_moviecountries WHERE country = (SELECT country FROM c))),
r AS (SELECT *, row_number() OVER (ORDER BY year DESC NULLS FIRST, movieid) AS rk FROM f0),
docs AS (
    SELECT movieid,
           CASE WHEN regexp_matches(movietitle, '^(.*) \([A-Za-z0-9/]+\)$', 's')
                THEN regexp_extract(movietitle, '^(.*) \([A-Za-z0-9/]+\)$', 1, 's') END AS title,
           TRY_CAST(split_part(year, '-', 1) AS SMALLINT) AS year
    FROM r WHERE rk <= 400),
g AS (SELECT movieid, list_sort(list_distinct(list(genre))) AS genres FROM imdb_moviegenres
      WHERE movieid IN (SELECT movieid FROM docs) GROUP BY movieid),
dr AS (SELECT c.movieid, list_sort(list_distinct(list(p.name))) AS directors
       FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
       WHERE c.role = 'director' AND c.movieid IN (SELECT movieid FROM docs) GROUP BY c.movieid),
ac AS (SELECT c.movieid, list_sort(list_distinct(list(p.name))) AS actors
       FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
       WHERE c.role = 'actor' AND c.movieid IN (SELECT movieid FROM docs) GROUP BY c.movieid),
f AS (SELECT d.movieid, d.title, d.year, g.genres FROM docs d JOIN g ON g.movieid = d.movieid),
mp AS (
    SELECT a.movieid, b.movieid AS bid, b.title AS btitle, b.year AS byear,
           row_number() OVER (PARTITION BY a.movieid ORDER BY b.year DESC NULLS LAST, b.movieid) AS rk
    FROM f a JOIN f b ON a.movieid <> b.movieid AND list_has_all(b.genres, a.genres)),
most AS (
    SELECT movieid, list(struct_pack(title := btitle, year := byear) ORDER BY byear DESC NULLS LAST, bid)
               AS most_related_movies
    FROM mp WHERE rk <= 10 GROUP BY movieid),
rp AS (
    SELECT a.movieid, b.movieid AS bid, b.title AS btitle, b.year AS byear,
           row_number() OVER (PARTITION BY a.movieid ORDER BY len(list_intersect(a.genres, b.genres)) DESC,
                              b.year DESC NULLS LAST, b.movieid) AS rk
    FROM f a JOIN f b ON a.movieid <> b.movieid
    WHERE len(list_intersect(a.genres, b.genres)) >= len(a.genres) / 2.0
      AND len(list_intersect(a.genres, b.genres)) < len(a.genres)),
rel AS (
    SELECT movieid, list(struct_pack(title := btitle, year := byear) ORDER BY byear DESC NULLS LAST, bid)
               AS related_movies
    FROM rp WHERE rk <= 10 GROUP BY movieid)
SELECT d.movieid, d.title, d.year,
       coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres,
       coalesce(dr.directors, CAST([] AS VARCHAR[])) AS directors,
       coalesce(ac.actors, CAST([] AS VARCHAR[])) AS actors,
       coalesce(most.most_related_movies, CAST([] AS STRUCT(title VARCHAR, year SMALLINT)[])) AS most_related_movies,
       coalesce(rel.related_movies, CAST([] AS STRUCT(title VARCHAR, year SMALLINT)[])) AS related_movies
FROM docs d
LEFT JOIN g ON g.movieid = d.movieid
LEFT JOIN dr ON dr.movieid = d.movieid
LEFT JOIN ac ON ac.movieid = d.movieid
LEFT JOIN most ON most.movieid = d.movieid
LEFT JOIN rel ON rel.movieid = d.movieid
