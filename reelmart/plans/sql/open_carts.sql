WITH carts AS (SELECT customerid, min(orderid) AS orderid FROM shop_orders WHERE status IS NULL GROUP BY customerid),
v AS (
    SELECT d.orderid, d.prod_id, m.movietitle AS title, d.quantity, d.price AS line_price,
           p.price AS unit_price, p.description, i.stock
    FROM orderdetail d
    JOIN products p ON p.prod_id = d.prod_id
    JOIN imdb_movies m ON m.movieid = p.movieid
    JOIN inventory i ON i.prod_id = d.prod_id)
SELECT c.customerid, c.orderid, v.prod_id, v.title, v.quantity, v.line_price, v.unit_price, v.description, v.stock
FROM carts c LEFT JOIN v ON v.orderid = c.orderid
