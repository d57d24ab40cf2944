-- uses: clean_impressions, clean_clicks
WITH spans AS (
    SELECT user_id, event_date AS date,
           (SELECT count(*) FROM clean_clicks AS later
            WHERE later.user_id = c.user_id AND later.event_date = c.event_date
              AND later.event_ts >= c.event_ts AND later.event_ts < c.event_ts + INTERVAL 60 SECOND) AS span_clicks
    FROM clean_clicks AS c
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
), days AS (
    SELECT user_id, date, count(*) AS clicks, ifnull(shown, 0) AS impressions, max(span_clicks) AS peak_clicks
    FROM spans
    LEFT JOIN (SELECT user_id, event_date AS date, count(*) AS shown FROM clean_impressions GROUP BY ALL)
        USING (user_id, date)
    GROUP BY ALL
)
SELECT *, peak_clicks >= 5 AS is_burst, clicks >= 5 AND clicks > impressions AS is_excess
FROM days
WHERE is_burst OR is_excess
