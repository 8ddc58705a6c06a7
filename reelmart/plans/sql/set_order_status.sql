WITH c AS (SELECT DISTINCT event_id, orderid, status FROM shop_events WHERE kind = 'status_change'),
l AS (SELECT orderid, max(struct_pack(e := event_id, s := status)) AS m FROM c GROUP BY orderid)
SELECT o.orderid,
       CASE WHEN l.orderid IS NOT NULL THEN l.m.s ELSE o.status END AS status,
       coalesce(l.orderid IS NOT NULL AND l.m.s = 'Paid' AND NOT coalesce(o.status = 'Paid', false), false)
           AS became_paid
FROM shop_orders o LEFT JOIN l ON l.orderid = o.orderid
