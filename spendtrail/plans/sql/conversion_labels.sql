-- uses: clean_clicks, clean_orders
SELECT c.user_id, event_date AS date, (o.user_id IS NOT NULL)::INTEGER AS converted
FROM clean_clicks AS c LEFT JOIN clean_orders AS o ON o.user_id = c.user_id AND order_date = event_date
