-- uses: channel_daily_metrics
SELECT * EXCLUDE (cvr_estimate),
       spend_usd / nullif(clicks, 0) AS cpc_estimate,
       spend_usd / nullif(revenue_usd, 0) AS cost_to_revenue_ratio
FROM channel_daily_metrics
