-- uses: _typed_campaigns, _typed_spend, _typed_events, _typed_orders, clean_customers
WITH repeats(table_name, total_rows, distinct_rows) AS (
    SELECT 'ad_campaigns', count(*),
           count(DISTINCT (campaign_id, campaign_name, channel, start_date, end_date, budget_usd, objective))
    FROM ad_campaigns
    UNION ALL
    SELECT 'ad_spend', count(*), count(DISTINCT (campaign_id, date, spend_usd)) FROM ad_spend
    UNION ALL
    SELECT 'ad_impressions', count(*), count(DISTINCT (user_id, campaign_id, device, country, placement, event_ts))
    FROM ad_impressions
    UNION ALL
    SELECT 'ad_clicks', count(*), count(DISTINCT (user_id, campaign_id, device, country, placement, event_ts))
    FROM ad_clicks
    UNION ALL
    SELECT 'shop_customers', count(*), count(DISTINCT (user_id, signup_date, first_touch_channel)) FROM shop_customers
    UNION ALL
    SELECT 'shop_orders', count(*), count(DISTINCT (user_id, order_date, device, revenue_usd)) FROM shop_orders
), failures(table_name, by_rule) AS (
    SELECT 'ad_campaigns', MAP {
        'missing_id': count(*) - count(campaign_id),
        'bad_date': count(*) FILTER (start_date IS NULL OR end_date IS NULL),
        'bad_amount': count(*) FILTER (budget_usd IS NULL OR budget_usd < 0),
        'repeated_id': count(campaign_id) - count(DISTINCT campaign_id)}
    FROM _typed_campaigns
    UNION ALL
    SELECT 'ad_spend', MAP {
        'missing_id': count(*) - count(campaign_id),
        'bad_date': count(*) - count(date),
        'bad_amount': count(*) FILTER (spend_usd IS NULL OR isnan(spend_usd) OR spend_usd < 0),
        'unknown_campaign': count(campaign_id) FILTER (campaign_id NOT IN (SELECT campaign_id FROM ad_campaigns))}
    FROM _typed_spend
    UNION ALL
    SELECT table_name, MAP {
        'missing_id': count(load_date) FILTER (user_id IS NULL OR campaign_id IS NULL),
        'bad_date': count(load_date) - count(event_ts),
        'unknown_campaign': count(campaign_id) FILTER (campaign_id NOT IN (SELECT campaign_id FROM ad_campaigns))}
    FROM (VALUES ('ad_impressions'), ('ad_clicks')) AS logs(table_name) LEFT JOIN _typed_events USING (table_name)
    GROUP BY table_name
    UNION ALL
    SELECT 'shop_customers', MAP {
        'missing_id': count(*) - count(user_id),
        'bad_date': count(*) - count(signup_date),
        'repeated_id': count(user_id) - count(DISTINCT user_id)}
    FROM clean_customers
    UNION ALL
    SELECT 'shop_orders', MAP {
        'missing_id': count(*) - count(user_id),
        'bad_date': count(*) - count(order_date),
        'bad_amount': count(*) FILTER (revenue_usd IS NULL OR isnan(revenue_usd) OR revenue_usd < 0),
        'unknown_customer': count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM shop_customers))}
    FROM _typed_orders
    UNION ALL
    SELECT table_name, MAP {'repeated_row': total_rows - distinct_rows} FROM repeats
)
SELECT table_name, unnest(map_keys(by_rule)) AS rule, total_rows, unnest(map_values(by_rule)) AS failed_rows
FROM failures JOIN repeats USING (table_name)
