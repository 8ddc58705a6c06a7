-- Rows removed per city when purging the two most populous cities.
WITH cities AS (
    SELECT city FROM customers WHERE city IS NOT NULL
    GROUP BY city ORDER BY count(*) DESC, city LIMIT 2),
cu AS (SELECT customerid, city FROM customers WHERE city IN (SELECT city FROM cities)),
o AS (SELECT o.orderid, cu.city FROM shop_orders o JOIN cu ON o.customerid = cu.customerid),
l AS (SELECT o.city, count(*) AS n FROM orderdetail d JOIN o ON d.orderid = o.orderid GROUP BY o.city)
SELECT c.city,
       CAST((SELECT count(*) FROM cu WHERE cu.city = c.city) AS BIGINT) AS customers,
       CAST((SELECT count(*) FROM o WHERE o.city = c.city) AS BIGINT) AS orders,
       CAST(coalesce((SELECT n FROM l WHERE l.city = c.city), 0) AS BIGINT) AS lines
FROM cities c
