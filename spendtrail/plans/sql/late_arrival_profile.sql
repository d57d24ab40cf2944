-- uses: _typed_spend, _typed_events, _typed_orders
WITH delays AS (
    SELECT table_name, (load_date - event_date)::INTEGER AS delay_days FROM _typed_events
    UNION ALL
    SELECT 'ad_spend', (load_date - date)::INTEGER FROM _typed_spend
    UNION ALL
    SELECT 'shop_orders', (load_date - order_date)::INTEGER FROM _typed_orders
), shares AS (
    SELECT *, cume_dist() OVER (PARTITION BY table_name, delay_days IS NULL ORDER BY delay_days) AS share FROM delays
)
SELECT table_name, delay_days, count(*) AS row_count, max(share) FILTER (delay_days IS NOT NULL) AS cumulative_share
FROM shares
GROUP BY ALL
