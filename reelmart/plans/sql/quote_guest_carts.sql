WITH e AS (SELECT DISTINCT event_id, cart_id, prod_id, quantity FROM shop_events WHERE kind = 'guest_set'),
last AS (SELECT cart_id, prod_id, max(struct_pack(e := event_id, q := quantity)).q AS quantity FROM e GROUP BY cart_id, prod_id),
lines AS (SELECT * FROM last WHERE quantity IS NOT NULL AND quantity > 0),
priced AS (SELECT prod_id, price FROM products
           WHERE price IS NOT NULL AND prod_id NOT IN (SELECT prod_id FROM inventory WHERE stock = 0)),
a AS (SELECT l.cart_id, count(*) AS n, sum(coalesce(p.price * l.quantity, 0)) AS amount
      FROM lines l LEFT JOIN priced p ON p.prod_id = l.prod_id GROUP BY l.cart_id)
SELECT cart_id, CAST(n AS BIGINT) AS lines, CAST(amount AS DECIMAL(28,2)) AS amount,
       CAST(round(amount * (1 + 15 * 0.01), 2) AS DECIMAL(28,2)) AS total
FROM a
