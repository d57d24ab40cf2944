-- uses: clean_daily_spend, upsert_campaigns
SELECT date, channel, sum(spend_usd) AS spend_usd
FROM clean_daily_spend LEFT JOIN upsert_campaigns USING (campaign_id)
WHERE date IS NOT NULL
GROUP BY ALL
