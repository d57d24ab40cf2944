-- uses: _channel_day_spend, upsert_customers, clean_orders
WITH spent AS (
    SELECT date_trunc('week', date)::DATE AS week_start, channel, sum(spend_usd) AS amount
    FROM _channel_day_spend
    GROUP BY ALL
), won AS (
    SELECT date_trunc('week', signup_date)::DATE AS week_start, first_touch_channel AS channel,
           count(DISTINCT user_id) AS people, ifnull(sum(revenue_usd), 0) AS booked
    FROM upsert_customers LEFT JOIN clean_orders USING (user_id)
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
)
SELECT ifnull(spent.week_start, won.week_start) AS week_start, ifnull(spent.channel, won.channel) AS channel,
       ifnull(amount, 0) AS spend_usd, ifnull(people, 0) AS signups, ifnull(booked, 0) AS revenue_usd,
       ifnull(amount, 0) / people AS cac_usd, booked / people AS ltv_usd, booked / nullif(amount, 0) AS ltv_to_cac
FROM spent FULL JOIN won ON won.week_start = spent.week_start AND won.channel IS NOT DISTINCT FROM spent.channel
