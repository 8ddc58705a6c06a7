WITH e AS (SELECT DISTINCT event_id, kind, orderid, prod_id, quantity, old_price, new_price
           FROM shop_events WHERE kind IN ('line_insert', 'line_update', 'line_delete')),
j AS (SELECT e.*, i.stock FROM e LEFT JOIN inventory i ON i.prod_id = e.prod_id),
acc AS (SELECT * FROM j WHERE NOT coalesce(kind IN ('line_insert', 'line_update') AND stock IS NOT NULL
                                           AND stock < quantity, false)),
d AS (SELECT acc.orderid, o.tax,
             CASE kind WHEN 'line_insert' THEN coalesce(new_price, 0)
                       WHEN 'line_update' THEN coalesce(new_price, 0) - coalesce(old_price, 0)
                       ELSE -coalesce(old_price, 0) END AS delta
      FROM acc JOIN shop_orders o ON o.orderid = acc.orderid),
s AS (SELECT orderid, sum(delta) AS dn, sum(round(delta * (1 + tax * 0.01), 2)) AS dt FROM d GROUP BY orderid)
SELECT o.orderid, CAST(o.netamount + s.dn AS DECIMAL(18,2)) AS netamount,
       CAST(o.totalamount + s.dt AS DECIMAL(18,2)) AS totalamount
FROM shop_orders o JOIN s ON s.orderid = o.orderid
