-- uses: channel_daily_metrics
SELECT date, spend_usd, impressions, clicks, ifnull(clicks / nullif(impressions, 0), 0) AS ctr, revenue_usd
FROM (
    SELECT date, sum(COLUMNS('_usd$')), sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM channel_daily_metrics
    GROUP BY ALL
)
