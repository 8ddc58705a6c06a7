SELECT d.orderid, d.prod_id, m.movietitle AS title, p.price AS unit_price, d.quantity, d.price AS paid_amount
FROM orderdetail d
JOIN products p ON p.prod_id = d.prod_id
JOIN imdb_movies m ON m.movieid = p.movieid
WHERE d.orderid IN (SELECT orderid FROM shop_orders)
