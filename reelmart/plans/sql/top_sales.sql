-- Best-selling film per order year over all years with closed orders; ties kept.
WITH o AS (
    SELECT orderid, CAST(year(orderdate) AS INTEGER) AS year
    FROM shop_orders WHERE status IS NOT NULL),
s AS (
    SELECT o.year, m.movieid, m.movietitle AS film, SUM(d.quantity) AS sales
    FROM orderdetail d
    JOIN o ON o.orderid = d.orderid
    JOIN products p ON p.prod_id = d.prod_id
    JOIN imdb_movies m ON m.movieid = p.movieid
    GROUP BY o.year, m.movieid, m.movietitle)
SELECT year, movieid, film, CAST(sales AS BIGINT) AS sales
FROM s
WHERE sales = (SELECT max(s2.sales) FROM s s2 WHERE s2.year = s.year)
