WITH e AS (SELECT DISTINCT event_id, cart_id, prod_id, quantity FROM shop_events WHERE kind = 'guest_set'),
ok AS (SELECT * FROM e WHERE prod_id IN (SELECT prod_id FROM products)
                          AND prod_id NOT IN (SELECT prod_id FROM inventory WHERE stock = 0)),
last AS (SELECT cart_id, prod_id, max(struct_pack(e := event_id, q := quantity)).q AS quantity FROM ok GROUP BY cart_id, prod_id)
SELECT cart_id, prod_id, quantity FROM last WHERE quantity IS NOT NULL AND quantity > 0
