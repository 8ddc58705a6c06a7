SELECT orderid, orderdate, customerid, netamount, tax, totalamount, status,
       strftime(orderdate, '%Y%m') AS month
FROM shop_orders
