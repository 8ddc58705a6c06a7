-- The 400 newest films (year text descending, NULL first) of the country with the most rows.
WITH c AS (
    SELECT country FROM imdb_moviecountries GROUP BY country ORDER BY count(*) DESC, country LIMIT 1),
f AS (
    SELECT * FROM imdb_movies
    WHERE movieid IN (SELECT movieid FROM imdb_moviecountries WHERE country = (SELECT country FROM c))),
r AS (SELECT *, row_number() OVER (ORDER BY year DESC NULLS FIRST, movieid) AS rk FROM f)
SELECT CAST(rk AS INTEGER) AS rank, movieid,
       CASE WHEN regexp_matches(movietitle, '^(.*) \([A-Za-z0-9/]+\)$', 's')
            THEN regexp_extract(movietitle, '^(.*) \([A-Za-z0-9/]+\)$', 1, 's') END AS title,
       TRY_CAST(split_part(year, '-', 1) AS SMALLINT) AS year
FROM r WHERE rk <= 400
