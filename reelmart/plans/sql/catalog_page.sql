WITH f AS (SELECT *, row_number() OVER (ORDER BY movieid) AS rk FROM imdb_movies),
g AS (SELECT movieid, list_sort(list_distinct(list(genre))) AS genres FROM imdb_moviegenres GROUP BY movieid),
d AS (SELECT c.movieid, list_sort(list_distinct(list(p.name))) AS directors
      FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
      WHERE c.role = 'director' GROUP BY c.movieid)
SELECT CAST(f.rk AS INTEGER) AS rank, f.movieid, f.movietitle, f.year,
       coalesce(g.genres, CAST([] AS VARCHAR[])) AS genres,
       coalesce(d.directors, CAST([] AS VARCHAR[])) AS directors
FROM f LEFT JOIN g ON g.movieid = f.movieid LEFT JOIN d ON d.movieid = f.movieid
WHERE f.rk <= 100
