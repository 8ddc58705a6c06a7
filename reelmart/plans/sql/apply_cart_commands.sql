-- Stored-cart commands folded in event order per cart line with list_reduce; state is
-- (k: 'P' present / 'A' absent, q: quantity, s: the product's stock, NULL for no cap).
WITH e AS (
    SELECT DISTINCT event_id, kind, cart_id AS orderid, prod_id, quantity
    FROM shop_events WHERE kind = 'cart_add' OR (kind = 'cart_set' AND quantity IS NOT NULL)),
c AS (
    SELECT e.event_id, e.kind, e.orderid, e.prod_id, e.quantity, i.stock
    FROM e
    JOIN (SELECT orderid FROM shop_orders WHERE status IS NULL) o ON o.orderid = e.orderid
    JOIN (SELECT prod_id FROM products WHERE price IS NOT NULL) p ON p.prod_id = e.prod_id
    LEFT JOIN inventory i ON i.prod_id = e.prod_id),
init AS (SELECT orderid, prod_id, CAST(sum(quantity) AS INTEGER) AS q0 FROM orderdetail GROUP BY 1, 2),
g AS (
    SELECT c.orderid, c.prod_id,
           list_prepend(
               struct_pack(k := CASE WHEN any_value(init.q0) IS NULL THEN 'A' ELSE 'P' END,
                           q := any_value(init.q0), s := CAST(NULL AS INTEGER)),
               list(struct_pack(k := c.kind, q := c.quantity, s := c.stock) ORDER BY c.event_id)) AS steps
    FROM c LEFT JOIN init ON init.orderid = c.orderid AND init.prod_id = c.prod_id
    GROUP BY c.orderid, c.prod_id),
f AS (
    SELECT orderid, prod_id,
           list_reduce(steps, lambda acc, x: CASE
               WHEN x.k = 'cart_add' AND acc.k = 'A' THEN
                   CASE WHEN x.s IS NULL OR x.s >= 1 THEN struct_pack(k := 'P', q := 1, s := x.s) ELSE acc END
               WHEN x.k = 'cart_add' THEN
                   CASE WHEN x.s IS NULL OR acc.q + 1 <= x.s
                        THEN struct_pack(k := 'P', q := acc.q + 1, s := x.s) ELSE acc END
               WHEN x.q <= 0 THEN struct_pack(k := 'A', q := CAST(NULL AS INTEGER), s := x.s)
               WHEN acc.k = 'A' THEN acc
               WHEN x.s IS NOT NULL AND x.q > x.s THEN acc
               ELSE struct_pack(k := 'P', q := x.q, s := x.s) END) AS final
    FROM g)
SELECT f.orderid, f.prod_id, CAST(f.final.q AS INTEGER) AS quantity,
       CAST(f.final.q * p.price AS DECIMAL(18,2)) AS price
FROM f JOIN products p ON p.prod_id = f.prod_id
WHERE f.final.k = 'P'
