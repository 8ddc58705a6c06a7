-- Settlement as in settle_orders.sql (a recursive walk over the paying orders in event order),
-- then each accepted order charges totalamount x 100 (missing totals filled from the lines) to the
-- wallet of the customer's latest checkout method before the paying event, and earns 5% as points.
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
    WHERE w.r < (SELECT count(*) FROM todo)),
acc AS (SELECT t.orderid, t.customerid, t.seq FROM todo t JOIN walk w ON w.r = t.r WHERE w.ok),
net AS (SELECT orderid, sum(coalesce(price, 0)) AS n FROM orderdetail
        WHERE orderid IN (SELECT orderid FROM acc) GROUP BY orderid),
tot AS (
    SELECT o.orderid,
           CASE WHEN coalesce(o.totalamount, 0) = 0 AND net.n IS NOT NULL
                THEN round(net.n * (1 + o.tax * 0.01), 2) ELSE o.totalamount END AS total
    FROM shop_orders o LEFT JOIN net ON net.orderid = o.orderid
    WHERE o.orderid IN (SELECT orderid FROM acc)),
ck AS (SELECT DISTINCT event_id, customerid, method FROM shop_events WHERE kind = 'checkout'),
m AS (
    SELECT a.orderid, max(struct_pack(e := ck.event_id, m := ck.method)).m AS method
    FROM acc a JOIN ck ON ck.customerid = a.customerid AND ck.event_id < a.seq
    GROUP BY a.orderid),
per_order AS (
    SELECT a.customerid, CAST(coalesce(tot.total, 0) * 100 AS BIGINT) AS cost,
           coalesce(m.method = 'use_points', false) AS points
    FROM acc a LEFT JOIN tot ON tot.orderid = a.orderid LEFT JOIN m ON m.orderid = a.orderid),
per_customer AS (
    SELECT customerid,
           sum(CASE WHEN points THEN 0 ELSE cost END) AS money,
           sum(CASE WHEN points THEN cost ELSE 0 END) AS spent,
           sum(CAST(round(cost * 0.05) AS BIGINT)) AS gain
    FROM per_order GROUP BY customerid)
SELECT p.customerid, CAST(coalesce(c.balance, 0) - p.money AS BIGINT) AS balance,
       CAST(coalesce(c.loyalty, 0) - p.spent + p.gain AS INTEGER) AS loyalty
FROM per_customer p LEFT JOIN customers c ON c.customerid = p.customerid
