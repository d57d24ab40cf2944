-- uses: upsert_customers, clean_orders
WITH members AS (
    SELECT *, date_trunc('week', signup_date)::DATE AS signup_week
    FROM upsert_customers
    WHERE signup_date <= DATE '2026-02-01'
), ages AS (
    SELECT signup_week, unnest(generate_series(0, (DATE '2026-02-01' - signup_week) // 7))::INTEGER AS age_weeks,
           count(*) AS cohort_size
    FROM members
    GROUP BY signup_week
), bought AS (
    SELECT signup_week, ((date_trunc('week', order_date)::DATE - signup_week) // 7)::INTEGER AS age_weeks,
           user_id, revenue_usd
    FROM members JOIN clean_orders USING (user_id)
    WHERE order_date BETWEEN signup_date AND DATE '2026-02-01'
), curve AS (
    SELECT signup_week, age_weeks, cohort_size, count(DISTINCT user_id) AS buyers,
           ifnull(sum(revenue_usd), 0) AS revenue_usd
    FROM ages LEFT JOIN bought USING (signup_week, age_weeks)
    GROUP BY ALL
)
SELECT *, buyers / cohort_size AS buyer_share,
       sum(revenue_usd) OVER (PARTITION BY signup_week ORDER BY age_weeks) / cohort_size AS cumulative_ltv
FROM curve
