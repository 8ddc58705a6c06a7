SELECT 'customers' AS "table", CAST(coalesce(max(customerid), 0) AS BIGINT) AS max_id FROM customers
UNION ALL
SELECT 'shop_orders', CAST(coalesce(max(orderid), 0) AS BIGINT) FROM shop_orders
