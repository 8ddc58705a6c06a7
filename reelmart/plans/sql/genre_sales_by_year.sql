SELECT CAST(year(o.orderdate) AS INTEGER) AS year, g.genre,
       CAST(sum(d.quantity) AS BIGINT) AS units,
       CAST(sum(coalesce(d.price, 0)) AS DECIMAL(28,2)) AS revenue
FROM orderdetail d
JOIN shop_orders o ON o.orderid = d.orderid AND o.status IS NOT NULL
JOIN products p ON p.prod_id = d.prod_id
JOIN (SELECT DISTINCT movieid, genre FROM imdb_moviegenres) g ON g.movieid = p.movieid
GROUP BY 1, 2
