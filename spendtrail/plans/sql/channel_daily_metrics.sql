-- uses: campaign_daily_metrics
SELECT date, channel, spend_usd, impressions, clicks,
       ifnull(clicks / nullif(impressions, 0), 0) AS ctr,
       revenue_usd,
       ifnull(campaign_rows / nullif(clicks, 0), 0) AS cvr_estimate,
       if(spend_usd > 0, revenue_usd / spend_usd, 0) AS roas
FROM (
    SELECT date, channel, count(*) AS campaign_rows, sum(spend_usd) AS spend_usd, sum(revenue_usd) AS revenue_usd,
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM campaign_daily_metrics
    GROUP BY ALL
)
