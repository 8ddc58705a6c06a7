-- Films whose cast includes both of the two most credited actor names.
WITH cast_rows AS (
    SELECT DISTINCT c.movieid, p.name FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
    WHERE c.role = 'actor'),
top2 AS (SELECT name FROM cast_rows GROUP BY name ORDER BY count(*) DESC, name LIMIT 2),
hit AS (
    SELECT movieid FROM cast_rows WHERE name IN (SELECT name FROM top2)
    GROUP BY movieid HAVING count(DISTINCT name) = (SELECT count(*) FROM top2))
SELECT m.movieid, m.movietitle, list_sort(list_distinct(list(cr.name))) AS actors
FROM imdb_movies m JOIN cast_rows cr ON cr.movieid = m.movieid
WHERE m.movieid IN (SELECT movieid FROM hit)
GROUP BY m.movieid, m.movietitle
