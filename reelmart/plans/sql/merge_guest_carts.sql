WITH e AS (SELECT DISTINCT * FROM shop_events),
gc AS (SELECT event_id, cart_id, prod_id, quantity FROM e WHERE kind = 'guest_set'
       AND prod_id IN (SELECT prod_id FROM products)
       AND prod_id NOT IN (SELECT prod_id FROM inventory WHERE stock = 0)),
gl AS (SELECT cart_id, prod_id, max(struct_pack(e := event_id, q := quantity)).q AS quantity
       FROM gc GROUP BY cart_id, prod_id),
guest AS (SELECT * FROM gl WHERE quantity IS NOT NULL AND quantity > 0),
merges AS (SELECT cart_id, max(struct_pack(e := event_id, c := customerid)) AS m
           FROM e WHERE kind = 'guest_merge' GROUP BY cart_id),
carts AS (SELECT customerid, min(orderid) AS orderid FROM shop_orders WHERE status IS NULL GROUP BY customerid),
targets AS (SELECT mg.cart_id, c.orderid, mg.m.e AS merge_id FROM merges mg JOIN carts c ON c.customerid = mg.m.c),
gt AS (SELECT t.orderid, g.prod_id, max(struct_pack(e := t.merge_id, q := g.quantity)).q AS gq
       FROM guest g JOIN targets t ON t.cart_id = g.cart_id LEFT JOIN inventory s ON s.prod_id = g.prod_id
       WHERE s.stock IS NULL OR g.quantity <= s.stock GROUP BY t.orderid, g.prod_id),
allowed AS (
    SELECT gt.orderid, gt.prod_id, gt.gq AS quantity, CAST(gt.gq * p.price AS DECIMAL(18,2)) AS price
    FROM gt LEFT JOIN inventory i ON i.prod_id = gt.prod_id JOIN products p ON p.prod_id = gt.prod_id
    WHERE i.stock IS NULL OR gt.gq <= i.stock),
stored AS (
    SELECT orderid, prod_id, sum(price) * 100 AS s, count(price) AS n, sum(quantity) AS q
    FROM orderdetail WHERE orderid IN (SELECT orderid FROM targets) GROUP BY orderid, prod_id),
kept AS (
    SELECT orderid, prod_id, CAST(q AS INTEGER) AS quantity,
           CASE WHEN n = 0 THEN NULL
                ELSE CAST(CAST((2 * CAST(s AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS price
    FROM stored s
    WHERE NOT EXISTS (SELECT 1 FROM allowed a WHERE a.orderid = s.orderid AND a.prod_id = s.prod_id))
SELECT orderid, prod_id, quantity, price FROM kept
UNION ALL
SELECT orderid, prod_id, quantity, price FROM allowed
