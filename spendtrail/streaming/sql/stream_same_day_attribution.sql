-- uses: click_touches, clean_orders
SELECT date, campaign_id, user_id, count(*) AS order_count, sum(revenue_usd) AS revenue_usd
FROM click_touches JOIN clean_orders USING (user_id)
WHERE order_date = date AND campaign_id IS NOT NULL
GROUP BY ALL
