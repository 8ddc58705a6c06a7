WITH o AS (
    SELECT customerid, orderid, orderdate, totalamount,
           row_number() OVER (PARTITION BY customerid ORDER BY orderdate DESC, orderid DESC) AS rk
    FROM shop_orders WHERE status IS NOT NULL),
l AS (
    SELECT d.orderid,
           list(struct_pack(title := m.movietitle, quantity := d.quantity,
                            amount := CAST(p.price * d.quantity AS DECIMAL(28,2)), paid_amount := d.price)
                ORDER BY m.movietitle, d.quantity, d.price NULLS FIRST, CAST(p.price * d.quantity AS DECIMAL(28,2)) NULLS FIRST) AS lines
    FROM orderdetail d JOIN products p ON p.prod_id = d.prod_id JOIN imdb_movies m ON m.movieid = p.movieid
    GROUP BY d.orderid)
SELECT o.customerid, CAST(o.rk AS INTEGER) AS rank, o.orderid, o.orderdate, o.totalamount,
       coalesce(l.lines, CAST([] AS STRUCT(title VARCHAR, quantity INTEGER, amount DECIMAL(28,2),
                                           paid_amount DECIMAL(18,2))[])) AS lines
FROM o LEFT JOIN l ON l.orderid = o.orderid
