-- uses: clean_impressions, clean_clicks
SELECT *, date_diff('second', impression_ts, click_ts) AS delay_seconds
FROM (
    SELECT c.user_id, c.campaign_id, c.event_ts AS click_ts,
           (SELECT max(i.event_ts) FROM clean_impressions AS i
            WHERE i.user_id = c.user_id AND i.campaign_id = c.campaign_id
              AND i.event_ts BETWEEN c.event_ts - INTERVAL 24 HOUR AND c.event_ts) AS impression_ts
    FROM clean_clicks AS c
)
