-- What the four SQL functions return over all closed orders, the busiest genre and titles with 'the'.
WITH s AS (
    SELECT year(o.orderdate) AS year, m.movieid, m.movietitle AS film, sum(d.quantity) AS sales
    FROM orderdetail d
    JOIN shop_orders o ON o.orderid = d.orderid
    JOIN products p ON p.prod_id = d.prod_id
    JOIN imdb_movies m ON m.movieid = p.movieid
    WHERE o.status IS NOT NULL
    GROUP BY 1, 2, 3),
films AS (
    SELECT movieid, movietitle AS film, TRY_CAST(split_part(year, '-', 1) AS SMALLINT) AS start_year
    FROM imdb_movies
    WHERE movieid IN (SELECT movieid FROM imdb_moviegenres WHERE genre = (
        SELECT genre FROM imdb_moviegenres GROUP BY genre ORDER BY count(*) DESC, genre LIMIT 1))),
af AS (
    SELECT a.personid, p.name, f.*
    FROM (SELECT DISTINCT personid, movieid FROM imdb_credits WHERE role = 'actor') a
    JOIN films f ON f.movieid = a.movieid
    JOIN imdb_people p ON p.personid = a.personid),
st AS (
    SELECT personid, count(*) AS num, min(start_year) AS debut FROM af GROUP BY personid HAVING count(*) >= 5),
dir AS (
    SELECT DISTINCT c.personid AS directorid, c.movieid
    FROM imdb_credits c JOIN imdb_people p ON p.personid = c.personid WHERE c.role = 'director')
SELECT 'top_sales' AS function, CAST(year AS VARCHAR) AS label, movieid, film, CAST(sales AS BIGINT) AS n
FROM s WHERE sales = (SELECT max(s2.sales) FROM s s2 WHERE s2.year = s.year)
UNION ALL
SELECT 'top_actors', af.name, af.movieid, af.film, st.num
FROM af JOIN st ON st.personid = af.personid AND af.start_year = st.debut JOIN dir ON dir.movieid = af.movieid
UNION ALL
SELECT 'search_movies', 'the', movieid, movietitle, NULL FROM imdb_movies m
WHERE movietitle ILIKE '%the%'
  AND EXISTS (SELECT 1 FROM imdb_moviegenres g WHERE g.movieid = m.movieid AND g.genre LIKE '%a%')
UNION ALL
SELECT 'month_text', strftime(orderdate, '%Y%m'), NULL, NULL, count(*) FROM shop_orders GROUP BY 2
