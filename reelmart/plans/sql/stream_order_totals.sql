-- Order amounts plus the deltas of every distinct line-change event (no stock check), the total
-- delta rounded per event; only orders with events.
WITH e AS (
    SELECT DISTINCT event_id, kind, orderid, old_price, new_price
    FROM shop_events WHERE kind IN ('line_insert', 'line_update', 'line_delete')),
d AS (
    SELECT e.orderid, o.tax,
           CASE e.kind WHEN 'line_insert' THEN coalesce(e.new_price, 0)
                       WHEN 'line_update' THEN coalesce(e.new_price, 0) - coalesce(e.old_price, 0)
                       ELSE -coalesce(e.old_price, 0) END AS delta
    FROM e JOIN shop_orders o ON o.orderid = e.orderid),
s AS (SELECT orderid, sum(delta) AS dn, sum(round(delta * (1 + tax * 0.01), 2)) AS dt FROM d GROUP BY orderid)
SELECT o.orderid, CAST(o.netamount + s.dn AS DECIMAL(18,2)) AS netamount,
       CAST(o.totalamount + s.dt AS DECIMAL(18,2)) AS totalamount
FROM shop_orders o JOIN s ON s.orderid = o.orderid
