-- uses: _channel_day_spend, clean_orders
SELECT channel, lag_days, count(booked_usd) AS day_pairs,
       nullif(corr(spend_usd, booked_usd), 'NaN'::DOUBLE) AS correlation
FROM (SELECT *, unnest(range(8))::INTEGER AS lag_days FROM _channel_day_spend)
LEFT JOIN (SELECT order_date, sum(revenue_usd) AS booked_usd FROM clean_orders GROUP BY ALL)
       ON order_date = date + lag_days
GROUP BY ALL
