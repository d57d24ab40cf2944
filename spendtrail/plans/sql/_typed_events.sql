SELECT *, event_ts::DATE AS event_date
FROM (
    SELECT table_name, load_date, user_id, campaign_id, device, country, placement,
           CASE WHEN regexp_full_match(event_ts, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND event_ts >= '0001'
                THEN try_cast(event_ts AS TIMESTAMP) END AS event_ts
    FROM (
        SELECT 'ad_impressions' AS table_name, * FROM ad_impressions
        UNION ALL
        SELECT 'ad_clicks', * FROM ad_clicks
    )
)
