-- uses: _typed_events
SELECT date_trunc('hour', event_ts) AS hour_start, campaign_id,
       count(*) FILTER (table_name = 'ad_impressions') AS impressions,
       count(*) FILTER (table_name = 'ad_clicks') AS clicks,
       ifnull(clicks / nullif(impressions, 0), 0) AS ctr
FROM _typed_events
WHERE event_ts IS NOT NULL
GROUP BY hour_start, campaign_id
