-- uses: clean_impressions, clean_clicks
SELECT *
FROM (SELECT user_id, event_date AS date, count(*) AS impressions FROM clean_impressions GROUP BY ALL)
LEFT JOIN (SELECT user_id, event_date AS date, count(*) AS clicks FROM clean_clicks GROUP BY ALL) USING (user_id, date)
