WITH e AS (SELECT DISTINCT event_id, customerid, promo FROM shop_events WHERE kind = 'promo'),
p AS (SELECT customerid, max(struct_pack(e := event_id, p := promo)).p AS promo FROM e GROUP BY customerid),
carts AS (SELECT o.orderid, o.customerid, o.tax, p.promo FROM shop_orders o JOIN p ON p.customerid = o.customerid
          WHERE o.status IS NULL AND p.promo IS NOT NULL),
l AS (SELECT d.orderid, d.prod_id, d.quantity, d.price, pr.price AS list, c.promo, c.tax,
             CASE WHEN pr.price IS NOT NULL
                  THEN CAST(d.quantity * round(pr.price * (1 - c.promo * 0.01), 2) AS DECIMAL(18,2))
                  ELSE d.price END AS new_price
      FROM orderdetail d JOIN carts c ON c.orderid = d.orderid LEFT JOIN products pr ON pr.prod_id = d.prod_id),
n AS (SELECT orderid, sum(coalesce(new_price, 0)) AS net FROM l GROUP BY orderid)
SELECT l.orderid, l.prod_id, l.new_price AS price, CAST(n.net AS DECIMAL(18,2)) AS netamount,
       CAST(round(n.net * (1 + l.tax * 0.01), 2) AS DECIMAL(18,2)) AS totalamount
FROM l JOIN n ON n.orderid = l.orderid
WHERE l.list IS NOT NULL
