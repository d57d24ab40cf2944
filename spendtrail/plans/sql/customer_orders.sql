-- uses: upsert_customers, clean_orders
SELECT user_id, signup_date, first_touch_channel, order_date,
       nullif(count(revenue_usd), 0) AS order_count, sum(revenue_usd) AS revenue_usd
FROM upsert_customers LEFT JOIN clean_orders USING (user_id)
GROUP BY ALL
