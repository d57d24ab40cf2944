-- uses: channel_daily_metrics
SELECT count(*) AS total_rows,
       count(*) FILTER (date IS NOT NULL) AS non_null_dates,
       count(*) FILTER (revenue_usd IS NOT NULL) AS non_null_revenue,
       count(*) FILTER (spend_usd IS NOT NULL) AS non_null_spend
FROM channel_daily_metrics
