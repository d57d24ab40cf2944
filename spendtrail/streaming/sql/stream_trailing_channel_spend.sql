-- uses: clean_daily_spend, clean_clicks, upsert_campaigns
WITH activity AS (
    SELECT date, campaign_id, spend_usd AS amount, 0 AS clicked FROM clean_daily_spend
    UNION ALL
    SELECT event_date, campaign_id, 0, 1 FROM clean_clicks
)
SELECT end_date, channel, sum(amount) AS spend_usd, sum(clicked)::BIGINT AS clicks,
       sum(amount) / nullif(sum(clicked), 0) AS cpc_estimate
FROM (SELECT *, date + unnest(range(7))::INTEGER AS end_date FROM activity WHERE date IS NOT NULL)
LEFT JOIN (SELECT campaign_id, channel FROM upsert_campaigns) USING (campaign_id)
GROUP BY ALL
