-- Guest carts by the week they start in, and how many are claimed and checked out.
WITH e AS (SELECT DISTINCT event_id, ts AT TIME ZONE 'UTC' AS ts, kind, cart_id, customerid FROM shop_events),
s AS (SELECT cart_id, min(ts) AS start FROM e WHERE kind = 'guest_set' AND cart_id IS NOT NULL GROUP BY 1),
c AS (
    SELECT s.cart_id, e.ts AS claim, e.customerid
    FROM s JOIN e ON e.cart_id = s.cart_id AND e.kind = 'guest_merge' AND e.customerid IS NOT NULL AND e.ts >= s.start
    QUALIFY row_number() OVER (PARTITION BY s.cart_id ORDER BY e.ts, e.event_id) = 1)
SELECT CAST(date_trunc('week', s.start) AS DATE) AS week, count(*) AS carts, count(c.claim) AS claimed,
       count(*) FILTER (WHERE EXISTS (
           SELECT 1 FROM e WHERE e.kind = 'checkout' AND e.customerid = c.customerid AND e.ts >= c.claim)) AS checked_out,
       avg(date_diff('microsecond', s.start, c.claim)) / 3.6e9 AS hours_to_claim
FROM s LEFT JOIN c ON c.cart_id = s.cart_id
GROUP BY 1
