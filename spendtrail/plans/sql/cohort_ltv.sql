-- uses: clean_customers, clean_orders
SELECT *, ifnull(revenue_usd / buyers, 0) AS ltv_per_buyer
FROM (
    SELECT date_trunc('week', signup_date)::TIMESTAMP AS signup_week, first_touch_channel AS channel,
           count(DISTINCT user_id) AS signups,
           count(DISTINCT user_id) FILTER (revenue_usd IS NOT NULL) AS buyers,
           sum(revenue_usd) AS revenue_usd
    FROM clean_customers LEFT JOIN clean_orders USING (user_id)
    GROUP BY ALL
)
