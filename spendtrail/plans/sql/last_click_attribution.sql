-- uses: _last_click_orders
SELECT order_date, campaign_id, count(*) AS order_count, sum(revenue_usd) AS revenue_usd
FROM _last_click_orders
GROUP BY ALL
