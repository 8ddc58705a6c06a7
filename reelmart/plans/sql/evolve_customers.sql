SELECT customerid, address1, email, creditcard, username, password,
       CAST(coalesce(balance, 0) AS BIGINT) AS balance, CAST(coalesce(loyalty, 0) AS INTEGER) AS loyalty, promo
FROM customers
