WITH l AS (SELECT orderid, count(*) AS n, sum(quantity) AS u, sum(coalesce(price, 0)) AS a
           FROM orderdetail GROUP BY orderid)
SELECT o.orderid, o.customerid, CAST(coalesce(l.n, 0) AS BIGINT) AS lines,
       CAST(coalesce(l.u, 0) AS BIGINT) AS units, CAST(coalesce(l.a, 0) AS DECIMAL(28,2)) AS amount,
       coalesce(l.n, 0) > 0 AS non_empty
FROM shop_orders o LEFT JOIN l ON l.orderid = o.orderid
WHERE o.status IS NULL
