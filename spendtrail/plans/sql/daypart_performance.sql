-- uses: _typed_events, clean_orders, upsert_campaigns
SELECT *, ifnull(clicks / nullif(impressions, 0), 0) AS ctr,
       ifnull(buyer_clicks / nullif(clicks, 0), 0) AS buyer_click_share
FROM (
    SELECT channel, (dayofweek(event_ts) + 1)::INTEGER AS dow, strftime(event_ts, '%a') AS weekday,
           hour(event_ts)::INTEGER AS hour,
           count(*) FILTER (table_name = 'ad_impressions') AS impressions,
           count(*) FILTER (table_name = 'ad_clicks') AS clicks,
           count(buyer) FILTER (table_name = 'ad_clicks') AS buyer_clicks
    FROM _typed_events
    LEFT JOIN upsert_campaigns USING (campaign_id)
    LEFT JOIN (SELECT DISTINCT user_id AS buyer, order_date FROM clean_orders)
           ON buyer = user_id AND order_date = event_date
    WHERE event_ts IS NOT NULL
    GROUP BY ALL
)
