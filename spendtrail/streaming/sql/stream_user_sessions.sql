-- uses: _typed_events
WITH gaps AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE AS opens
    FROM _typed_events
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
       count(*) FILTER (table_name = 'ad_impressions') AS impressions,
       count(*) FILTER (table_name = 'ad_clicks') AS clicks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM gaps)
GROUP BY user_id, visit
