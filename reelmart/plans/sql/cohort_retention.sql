-- Customers of each first month who order again, and what they spend, in every month after.
WITH o AS (
    SELECT orderid, customerid, date_trunc('month', orderdate) AS month FROM shop_orders WHERE status IS NOT NULL),
c AS (SELECT customerid, min(month) AS cohort FROM o GROUP BY 1),
g AS (
    SELECT cohort, count(*) AS customers,
           unnest(range(date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS later
    FROM c GROUP BY 1),
a AS (
    SELECT c.cohort, date_diff('month', c.cohort, o.month) AS later, count(DISTINCT o.customerid) AS active
    FROM o JOIN c USING (customerid) GROUP BY 1, 2),
r AS (
    SELECT c.cohort, date_diff('month', c.cohort, o.month) AS later, sum(d.price) AS revenue
    FROM o JOIN c USING (customerid) JOIN orderdetail d USING (orderid) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y%m') AS cohort, CAST(g.later AS INTEGER) AS months_later, g.customers,
       coalesce(a.active, 0) AS active, CAST(coalesce(r.revenue, 0) AS DECIMAL(28, 2)) AS revenue
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.later = g.later
LEFT JOIN r ON r.cohort = g.cohort AND r.later = g.later
