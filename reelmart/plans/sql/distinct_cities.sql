-- Distinct cities of VISA customers with an order (carts included) in April 2016.
SELECT CAST(count(DISTINCT city) AS BIGINT) AS cities
FROM customers c
WHERE creditcardtype = 'VISA'
  AND EXISTS (SELECT 1 FROM shop_orders o
              WHERE o.customerid = c.customerid
                AND o.orderdate >= DATE '2016-04-01' AND o.orderdate < DATE '2016-05-01')
