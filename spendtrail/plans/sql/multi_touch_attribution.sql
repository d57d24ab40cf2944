-- uses: _multi_touch_credits
SELECT campaign_id, count(DISTINCT order_number) AS assisted_orders, sum(COLUMNS('_usd$'))
FROM _multi_touch_credits
GROUP BY ALL
