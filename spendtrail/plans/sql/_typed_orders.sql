SELECT user_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
            THEN try_cast(order_date AS DATE) END AS order_date,
       device, revenue_usd, load_date
FROM shop_orders
