-- Orders that became Paid, settled one by one in the order of the paying event: a recursive walk
-- carrying the remaining stock per product as a map. An order passes when each product's summed
-- quantity fits the remaining non-NULL stock; products without a stock figure always pass.
WITH RECURSIVE
ch AS (SELECT DISTINCT event_id, orderid, status FROM shop_events WHERE kind = 'status_change'),
lastc AS (SELECT orderid, max(struct_pack(e := event_id, s := status)) AS m FROM ch GROUP BY orderid),
todo AS (
    SELECT o.orderid, o.customerid, lastc.m.e AS seq,
           row_number() OVER (ORDER BY lastc.m.e, o.orderid) AS r
    FROM shop_orders o JOIN lastc ON lastc.orderid = o.orderid
    WHERE lastc.m.s = 'Paid' AND NOT coalesce(o.status = 'Paid', false)),
items AS (
    SELECT t.r, list(struct_pack(p := d.prod_id, q := CAST(d.q AS BIGINT))) AS items
    FROM todo t
    JOIN (SELECT orderid, prod_id, sum(quantity) AS q FROM orderdetail GROUP BY orderid, prod_id) d
      ON d.orderid = t.orderid
    JOIN inventory i ON i.prod_id = d.prod_id AND i.stock IS NOT NULL
    GROUP BY t.r),
start AS (
    SELECT map_from_entries(list(struct_pack(k := prod_id, v := CAST(stock AS BIGINT)))) AS m
    FROM inventory WHERE stock IS NOT NULL),
walk(r, stock, ok) AS (
    SELECT CAST(0 AS BIGINT), (SELECT m FROM start), CAST(NULL AS BOOLEAN)
    UNION ALL
    SELECT w.r + 1,
           CASE WHEN coalesce(list_bool_and(list_transform(i.items, lambda x: x.q <= w.stock[x.p])), true)
                THEN map_concat(w.stock, map_from_entries(coalesce(list_transform(i.items,
                         lambda x: struct_pack(k := x.p, v := w.stock[x.p] - x.q)), [])))
                ELSE w.stock END,
           coalesce(list_bool_and(list_transform(i.items, lambda x: x.q <= w.stock[x.p])), true)
    FROM walk w LEFT JOIN items i ON i.r = w.r + 1
    WHERE w.r < (SELECT count(*) FROM todo))
SELECT t.orderid, t.customerid, w.ok AS accepted
FROM todo t JOIN walk w ON w.r = t.r
