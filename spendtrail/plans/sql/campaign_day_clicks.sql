-- uses: clean_clicks
SELECT event_date AS date, campaign_id, count(*) AS clicks FROM clean_clicks GROUP BY ALL
