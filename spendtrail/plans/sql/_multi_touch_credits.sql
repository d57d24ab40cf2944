-- uses: clean_orders, clean_clicks
WITH touches AS (
    SELECT order_number, user_id, order_date, revenue_usd, campaign_id, event_date, min(event_ts) AS first_ts,
           pow(0.5, (order_date - event_date) / 7) AS weight
    FROM (SELECT *, row_number() OVER () AS order_number FROM clean_orders) JOIN clean_clicks USING (user_id)
    WHERE campaign_id IS NOT NULL AND event_date BETWEEN order_date - 7 AND order_date
    GROUP BY ALL
)
SELECT order_number, user_id, order_date, campaign_id,
       if(row_number() OVER (one_order ORDER BY first_ts, campaign_id) = 1, revenue_usd, 0) AS first_touch_usd,
       revenue_usd / count(*) OVER one_order AS linear_usd,
       revenue_usd * weight / sum(weight) OVER one_order AS time_decay_usd
FROM touches
WINDOW one_order AS (PARTITION BY order_number)
