SELECT user_id,
       CASE WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') AND signup_date >= '0001'
            THEN try_cast(signup_date AS DATE) END AS signup_date,
       first_touch_channel
FROM shop_customers
