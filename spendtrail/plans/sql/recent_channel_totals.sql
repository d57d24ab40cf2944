-- uses: recent_channel_days
SELECT channel, sum(revenue_usd) AS revenue_usd, sum(spend_usd) AS spend_usd, sum(clicks)::BIGINT AS clicks
FROM recent_channel_days
GROUP BY ALL
