-- uses: upsert_customers, clean_orders
WITH waits AS (
    SELECT first_touch_channel AS channel, signup_date,
           (SELECT min(order_date) FROM clean_orders AS o
            WHERE o.user_id = u.user_id AND order_date BETWEEN signup_date AND DATE '2026-02-01') AS first_order
    FROM upsert_customers AS u
    WHERE signup_date <= DATE '2026-02-01'
), people AS (
    SELECT *, (ifnull(first_order, DATE '2026-02-01') - signup_date)::INTEGER AS duration FROM waits
), steps AS (
    SELECT channel, duration AS days_since_signup,
           (SELECT count(*) FROM people AS other
            WHERE other.channel IS NOT DISTINCT FROM p.channel AND other.duration >= p.duration) AS at_risk,
           count(*) AS conversions
    FROM people AS p
    WHERE first_order IS NOT NULL
    GROUP BY channel, duration
)
SELECT *,
       1 - product(1 - conversions / at_risk) OVER (PARTITION BY channel ORDER BY days_since_signup) AS converted_share
FROM steps
