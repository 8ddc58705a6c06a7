WITH s AS (SELECT orderid, sum(coalesce(price, 0)) AS net FROM orderdetail GROUP BY orderid)
SELECT o.orderid, o.orderdate, o.customerid,
       CASE WHEN (o.netamount IS NULL OR o.totalamount IS NULL) AND s.net IS NOT NULL
            THEN CAST(s.net AS DECIMAL(18,2)) ELSE o.netamount END AS netamount,
       o.tax,
       CASE WHEN (o.netamount IS NULL OR o.totalamount IS NULL) AND s.net IS NOT NULL
            THEN CAST(round(s.net * (1 + o.tax * 0.01), 2) AS DECIMAL(18,2)) ELSE o.totalamount END AS totalamount,
       o.status
FROM shop_orders o LEFT JOIN s ON s.orderid = o.orderid
