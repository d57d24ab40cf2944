-- uses: channel_daily_metrics
WITH weeks AS (
    SELECT date_trunc('week', date)::DATE AS week_start, channel,
           sum(spend_usd) AS spend_usd, ifnull(sum(revenue_usd), 0) AS revenue_usd
    FROM channel_daily_metrics
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT w.*,
       w.spend_usd / nullif(sum(w.spend_usd) OVER (PARTITION BY w.week_start), 0) AS spend_share,
       w.revenue_usd / nullif(sum(w.revenue_usd) OVER (PARTITION BY w.week_start), 0) AS revenue_share,
       w.revenue_usd / nullif(earlier.revenue_usd, 0) AS revenue_vs_prior_week
FROM weeks AS w
LEFT JOIN weeks AS earlier ON earlier.week_start = w.week_start - 7 AND earlier.channel IS NOT DISTINCT FROM w.channel
