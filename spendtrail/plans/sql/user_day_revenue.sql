-- uses: clean_orders
SELECT order_date AS date, user_id, sum(revenue_usd) AS revenue_usd FROM clean_orders GROUP BY ALL
