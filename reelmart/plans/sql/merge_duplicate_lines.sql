-- Average price rounded half up to cents with exact integer arithmetic, summed quantity.
WITH g AS (
    SELECT orderid, prod_id, CAST(sum(price) * 100 AS HUGEINT) AS s, count(price) AS n,
           sum(quantity) AS q
    FROM orderdetail GROUP BY orderid, prod_id)
SELECT orderid, prod_id,
       CASE WHEN n = 0 THEN NULL
            ELSE CAST(CAST((2 * s + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS price,
       CAST(q AS INTEGER) AS quantity
FROM g
