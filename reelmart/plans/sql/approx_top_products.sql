-- The 100 most sold products by units over closed orders, exact counts, ties by smaller id.
SELECT d.prod_id, CAST(sum(d.quantity) AS BIGINT) AS units
FROM orderdetail d JOIN shop_orders o ON o.orderid = d.orderid
WHERE o.status IS NOT NULL
GROUP BY d.prod_id
ORDER BY units DESC, d.prod_id
LIMIT 100
