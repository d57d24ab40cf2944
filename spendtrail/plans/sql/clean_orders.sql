-- uses: _typed_orders
SELECT user_id, order_date, revenue_usd FROM _typed_orders WHERE revenue_usd >= 0 AND NOT isnan(revenue_usd)
