-- uses: _view_through_orders
SELECT order_date, last_seen AS campaign_id, count(*) AS order_count, sum(revenue_usd) AS revenue_usd
FROM _view_through_orders
WHERE last_seen IS NOT NULL
GROUP BY ALL
