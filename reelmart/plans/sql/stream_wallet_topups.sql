-- Balances of customers with at least one top-up: stored balance plus the non-negative amounts.
WITH e AS (SELECT DISTINCT event_id, customerid, amount FROM shop_events WHERE kind = 'topup'),
a AS (SELECT customerid, sum(greatest(coalesce(amount, 0), 0)) AS added FROM e GROUP BY customerid)
SELECT c.customerid, CAST(coalesce(c.balance, 0) + a.added AS BIGINT) AS balance
FROM customers c JOIN a ON a.customerid = c.customerid
