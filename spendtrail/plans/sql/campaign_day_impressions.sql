-- uses: clean_impressions
SELECT event_date AS date, campaign_id, count(*) AS impressions FROM clean_impressions GROUP BY ALL
