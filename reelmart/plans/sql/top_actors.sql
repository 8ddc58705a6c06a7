-- Actors with at least 5 films of the genre with the most rows, their debut films and directors.
WITH g AS (
    SELECT genre FROM imdb_moviegenres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1),
films AS (
    SELECT movieid, movietitle AS film, TRY_CAST(split_part(year, '-', 1) AS SMALLINT) AS start_year
    FROM imdb_movies
    WHERE movieid IN (SELECT movieid FROM imdb_moviegenres WHERE genre = (SELECT genre FROM g))),
acting AS (SELECT DISTINCT personid AS actorid, movieid FROM imdb_credits WHERE role = 'actor'),
af AS (
    SELECT a.actorid, p.name AS actor, f.movieid, f.film, f.start_year
    FROM acting a JOIN films f ON f.movieid = a.movieid JOIN imdb_people p ON p.personid = a.actorid),
st AS (
    SELECT actorid, count(*) AS num, min(start_year) AS debut
    FROM af GROUP BY actorid HAVING count(*) >= 5),
dir AS (
    SELECT DISTINCT c.personid AS directorid, c.movieid, p.name AS director
    FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid
    WHERE c.role = 'director')
SELECT af.actorid, af.actor, CAST(st.num AS INTEGER) AS num, CAST(st.debut AS SMALLINT) AS debut,
       af.movieid, af.film, dir.directorid, dir.director
FROM af
JOIN st ON st.actorid = af.actorid AND af.start_year = st.debut
JOIN dir ON dir.movieid = af.movieid
