-- uses: clean_impressions, clean_clicks, upsert_campaigns
SELECT channel, least(shown, 10)::INTEGER AS frequency, count(*) AS exposures, sum(shown)::BIGINT AS impressions,
       ifnull(sum(clicked), 0)::BIGINT AS clicks, count(clicked) AS clicked_exposures,
       ifnull(sum(clicked), 0) / sum(shown) AS ctr
FROM (SELECT user_id, campaign_id, count(*) AS shown FROM clean_impressions GROUP BY ALL)
LEFT JOIN (SELECT user_id, campaign_id, count(*) AS clicked FROM clean_clicks GROUP BY ALL) USING (user_id, campaign_id)
LEFT JOIN upsert_campaigns USING (campaign_id)
WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL
