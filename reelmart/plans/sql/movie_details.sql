WITH g AS (SELECT movieid, list_sort(list_distinct(list(genre))) AS genres FROM imdb_moviegenres GROUP BY movieid),
d AS (SELECT c.movieid, list_sort(list_distinct(list(p.name))) AS directors
      FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
      WHERE c.role = 'director' GROUP BY c.movieid)
SELECT m.movieid, m.movietitle, m.year, g.genres, coalesce(d.directors, CAST([] AS VARCHAR[])) AS directors
FROM imdb_movies m JOIN g ON g.movieid = m.movieid LEFT JOIN d ON d.movieid = m.movieid
