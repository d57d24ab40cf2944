-- uses: clean_orders, clean_clicks
SELECT o.*, (SELECT c.campaign_id FROM clean_clicks AS c
             WHERE c.user_id = o.user_id AND c.campaign_id IS NOT NULL
               AND c.event_date BETWEEN o.order_date - 7 AND o.order_date
             ORDER BY c.event_ts DESC, c.campaign_id LIMIT 1) AS campaign_id
FROM clean_orders AS o
