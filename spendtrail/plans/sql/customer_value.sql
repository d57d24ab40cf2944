-- uses: upsert_customers, clean_impressions, clean_clicks, clean_orders
SELECT u.user_id, signup_date, first_touch_channel,
       (SELECT count(*) FROM clean_impressions AS i WHERE i.user_id = u.user_id) AS impressions,
       (SELECT count(*) FROM clean_clicks AS c WHERE c.user_id = u.user_id) AS clicks,
       count(o.user_id) AS order_count, sum(o.revenue_usd) AS revenue_usd,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM upsert_customers AS u LEFT JOIN clean_orders AS o ON o.user_id = u.user_id
GROUP BY u.user_id, signup_date, first_touch_channel
