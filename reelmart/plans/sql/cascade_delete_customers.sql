-- Delete the ten customers with the most orders, with their orders and lines.
WITH heavy AS (SELECT customerid FROM shop_orders GROUP BY customerid ORDER BY count(*) DESC, customerid LIMIT 10),
v AS (SELECT customerid FROM customers WHERE customerid IN (SELECT customerid FROM heavy)),
go AS (SELECT orderid FROM shop_orders WHERE customerid IN (SELECT customerid FROM v))
SELECT 'customers' AS "table",
       CAST((SELECT count(*) FROM customers WHERE customerid NOT IN (SELECT customerid FROM v)) AS BIGINT) AS remaining,
       CAST((SELECT count(*) FROM customers WHERE customerid IN (SELECT customerid FROM v)) AS BIGINT) AS deleted
UNION ALL
SELECT 'shop_orders',
       (SELECT count(*) FROM shop_orders WHERE customerid IS NULL OR customerid NOT IN (SELECT customerid FROM v)),
       (SELECT count(*) FROM shop_orders WHERE customerid IN (SELECT customerid FROM v))
UNION ALL
SELECT 'orderdetail',
       (SELECT count(*) FROM orderdetail WHERE orderid IS NULL OR orderid NOT IN (SELECT orderid FROM go)),
       (SELECT count(*) FROM orderdetail WHERE orderid IN (SELECT orderid FROM go))
