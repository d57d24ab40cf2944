-- uses: _typed_events
SELECT event_date, load_date, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM _typed_events
WHERE table_name = 'ad_impressions'
GROUP BY ALL
