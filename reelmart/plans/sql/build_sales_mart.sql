-- Complete sales summed by month, film and customer country.
SELECT strftime(o.orderdate, '%Y%m') AS month, m.movieid, c.country,
       count(DISTINCT o.orderid) AS orders, count(DISTINCT c.customerid) AS customers,
       CAST(coalesce(sum(d.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(d.price), 0) AS DECIMAL(28,2)) AS revenue
FROM orderdetail d
JOIN shop_orders o ON o.orderid = d.orderid
JOIN products p ON p.prod_id = d.prod_id
JOIN imdb_movies m ON m.movieid = p.movieid
JOIN customers c ON c.customerid = o.customerid
WHERE o.status IS NOT NULL
GROUP BY 1, 2, 3
