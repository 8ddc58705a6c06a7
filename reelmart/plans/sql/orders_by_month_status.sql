SELECT strftime(orderdate, '%Y%m') AS month, status, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(totalamount) AS DECIMAL(28,2)) AS total
FROM shop_orders
GROUP BY 1, 2
