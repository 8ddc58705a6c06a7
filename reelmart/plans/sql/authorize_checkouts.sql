WITH req AS (SELECT DISTINCT event_id, customerid, method FROM shop_events WHERE kind = 'checkout'),
carts AS (SELECT customerid, min(orderid) AS orderid FROM shop_orders WHERE status IS NULL GROUP BY customerid),
l AS (SELECT orderid, count(*) AS n, sum(coalesce(price, 0)) AS net FROM orderdetail GROUP BY orderid),
cc AS (SELECT c.customerid, c.orderid, l.n,
              CAST(round(l.net * (1 + o.tax * 0.01), 2) * 100 AS BIGINT) AS cost
       FROM carts c JOIN shop_orders o ON o.orderid = c.orderid LEFT JOIN l ON l.orderid = c.orderid),
j AS (
    SELECT r.event_id, r.customerid, cc.orderid, cc.n, cc.cost,
           CAST(CASE WHEN r.method = 'use_points' THEN coalesce(cu.loyalty, 0) ELSE coalesce(cu.balance, 0) END
                AS BIGINT) AS wallet
    FROM req r LEFT JOIN cc ON cc.customerid = r.customerid LEFT JOIN customers cu ON cu.customerid = r.customerid),
v AS (
    SELECT *, CASE WHEN orderid IS NULL THEN 'no_cart' WHEN coalesce(n, 0) = 0 THEN 'empty'
                   WHEN wallet >= cost THEN 'approved' ELSE 'refused' END AS verdict
    FROM j)
SELECT event_id, customerid, orderid, verdict,
       CAST(CASE WHEN verdict = 'approved' THEN cost ELSE 0 END AS BIGINT) AS debit,
       CAST(wallet - CASE WHEN verdict = 'approved' THEN cost ELSE 0 END AS BIGINT) AS remaining
FROM v
