SELECT customerid, address1, email, creditcard, username,
       CAST(coalesce(balance, 0) AS BIGINT) AS balance, CAST(coalesce(loyalty, 0) AS INTEGER) AS loyalty
FROM customers
WHERE customerid IN (SELECT customerid FROM shop_events WHERE kind = 'checkout')
