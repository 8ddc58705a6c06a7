WITH d AS (
    SELECT prod_id, count(DISTINCT orderid) AS carts, sum(quantity) AS units
    FROM orderdetail WHERE orderid IN (SELECT orderid FROM shop_orders WHERE status IS NULL)
    GROUP BY prod_id)
SELECT d.prod_id, CAST(d.carts AS BIGINT) AS carts, CAST(d.units AS BIGINT) AS units, i.stock,
       coalesce(i.stock < d.units, false) AS short
FROM d LEFT JOIN inventory i ON i.prod_id = d.prod_id
