-- Pairs of films per closed order, the ten most frequent per film.
WITH b AS (
    SELECT DISTINCT o.orderid, m.movieid
    FROM shop_orders o
    JOIN orderdetail d ON d.orderid = o.orderid
    JOIN products p ON p.prod_id = d.prod_id
    JOIN imdb_movies m ON m.movieid = p.movieid
    WHERE o.status IS NOT NULL),
t AS (
    SELECT x.movieid, y.movieid AS other_movieid, count(*) AS together
    FROM b x JOIN b y ON y.orderid = x.orderid AND y.movieid <> x.movieid
    GROUP BY 1, 2),
r AS (
    SELECT *, row_number() OVER (PARTITION BY movieid ORDER BY together DESC, other_movieid) AS rank FROM t)
SELECT r.movieid, CAST(r.rank AS INTEGER) AS rank, r.other_movieid, r.together, r.together / n.orders AS share
FROM r JOIN (SELECT movieid, count(*) AS orders FROM b GROUP BY 1) n ON n.movieid = r.movieid
WHERE r.rank <= 10
