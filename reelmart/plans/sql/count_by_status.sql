-- Orders per status, NULL meaning open carts; 0 for a status without orders.
WITH w(status) AS (VALUES (CAST(NULL AS VARCHAR)), ('Shipped'), ('Paid'), ('Processed'))
SELECT w.status,
       CAST((SELECT count(*) FROM shop_orders o WHERE o.status IS NOT DISTINCT FROM w.status) AS BIGINT)
           AS orders
FROM w
