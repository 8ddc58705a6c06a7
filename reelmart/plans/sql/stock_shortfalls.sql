SELECT d.orderid, d.prod_id, d.quantity, i.stock
FROM orderdetail d JOIN inventory i ON i.prod_id = d.prod_id
WHERE d.orderid IN (SELECT orderid FROM shop_orders WHERE status IS NULL)
  AND i.stock IS NOT NULL AND i.stock < d.quantity
