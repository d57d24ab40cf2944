-- uses: clean_campaigns, clean_daily_spend, clean_impressions, clean_clicks, clean_customers, clean_orders
-- uses: campaign_daily_metrics, channel_daily_metrics
SELECT 'campaigns_silver' AS table_name, count(*) AS row_count, count(start_date) AS dated_rows,
       min(start_date) AS first_date, max(start_date) AS last_date,
       NULL::DOUBLE AS spend_usd, NULL::DOUBLE AS revenue_usd
FROM clean_campaigns
UNION ALL
SELECT 'daily_spend_silver', count(*), count(date), min(date), max(date), sum(spend_usd), NULL
FROM clean_daily_spend
UNION ALL
SELECT 'impressions_silver', count(*), count(event_date), min(event_date), max(event_date), NULL, NULL
FROM clean_impressions
UNION ALL
SELECT 'clicks_silver', count(*), count(event_date), min(event_date), max(event_date), NULL, NULL
FROM clean_clicks
UNION ALL
SELECT 'customers_silver', count(*), count(signup_date), min(signup_date), max(signup_date), NULL, NULL
FROM clean_customers
UNION ALL
SELECT 'orders_silver', count(*), count(order_date), min(order_date), max(order_date), NULL, sum(revenue_usd)
FROM clean_orders
UNION ALL
SELECT 'daily_channel_metrics_gold', count(*), count(date), min(date), max(date), sum(spend_usd), sum(revenue_usd)
FROM campaign_daily_metrics
UNION ALL
SELECT 'channel_daily_gold', count(*), count(date), min(date), max(date), sum(spend_usd), sum(revenue_usd)
FROM channel_daily_metrics
