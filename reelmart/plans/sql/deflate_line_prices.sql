-- Unit price = list price deflated 2% a year before the last closed-order year, rounded to cents,
-- times the quantity; lines without an order, product or list price keep their price.
WITH a AS (SELECT max(year(orderdate)) AS y FROM shop_orders WHERE status IS NOT NULL)
SELECT d.orderid, d.prod_id,
       CASE WHEN o.orderid IS NOT NULL AND p.price IS NOT NULL
            THEN CAST(d.quantity * CAST(round(CAST(p.price AS DOUBLE)
                      / pow(1.02, (SELECT y FROM a) - year(o.orderdate)), 2) AS DECIMAL(18,2)) AS DECIMAL(18,2))
            ELSE d.price END AS price,
       d.quantity
FROM orderdetail d
LEFT JOIN shop_orders o ON o.orderid = d.orderid
LEFT JOIN products p ON p.prod_id = d.prod_id
