-- uses: clean_orders, clean_clicks, upsert_campaigns
WITH steps AS (
    SELECT user_id, order_date, event_ts, channel,
           lag(channel) OVER (PARTITION BY user_id, order_date ORDER BY event_ts, channel) AS previous
    FROM (SELECT DISTINCT user_id, order_date FROM clean_orders)
    JOIN clean_clicks USING (user_id)
    JOIN upsert_campaigns USING (campaign_id)
    WHERE channel IS NOT NULL AND event_date BETWEEN order_date - 7 AND order_date
), paths AS (
    SELECT user_id, order_date, string_agg(channel, ' > ' ORDER BY event_ts, channel) AS channels
    FROM steps
    WHERE previous IS DISTINCT FROM channel
    GROUP BY ALL
)
SELECT ifnull(channels, '(none)') AS path, count(*) AS order_count, sum(revenue_usd) AS revenue_usd
FROM clean_orders LEFT JOIN paths USING (user_id, order_date)
GROUP BY ALL
