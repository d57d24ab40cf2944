-- uses: _last_click_orders, clean_impressions
SELECT o.*, (SELECT i.campaign_id FROM clean_impressions AS i
             WHERE i.user_id = o.user_id AND i.campaign_id IS NOT NULL
               AND i.event_date BETWEEN o.order_date - 1 AND o.order_date
             ORDER BY i.event_ts DESC, i.campaign_id LIMIT 1) AS last_seen
FROM _last_click_orders AS o
WHERE o.campaign_id IS NULL
