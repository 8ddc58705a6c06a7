-- Null share, distinct count and top-10 values of four customer and two order columns.
WITH long AS (
    SELECT 'city' AS "column", CAST(city AS VARCHAR) AS value FROM customers
    UNION ALL SELECT 'creditcardtype', CAST(creditcardtype AS VARCHAR) FROM customers
    UNION ALL SELECT 'gender', CAST(gender AS VARCHAR) FROM customers
    UNION ALL SELECT 'promo', CAST(promo AS VARCHAR) FROM customers
    UNION ALL SELECT 'status', CAST(status AS VARCHAR) FROM shop_orders
    UNION ALL SELECT 'tax', CAST(tax AS VARCHAR) FROM shop_orders),
pc AS (
    SELECT "column", count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null,
           count(DISTINCT value) AS n_distinct
    FROM long GROUP BY "column"),
pv AS (SELECT "column", value, count(*) AS cnt FROM long WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY cnt DESC, value) AS rk FROM pv)
SELECT r."column", CAST(rk AS INTEGER) AS rank, value, CAST(cnt AS BIGINT) AS count,
       CAST(pc.n_null AS DOUBLE) / pc.n_rows AS nulls, CAST(pc.n_distinct AS BIGINT) AS "distinct"
FROM r JOIN pc ON pc."column" = r."column"
WHERE rk <= 10
