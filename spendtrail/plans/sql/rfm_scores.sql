-- uses: clean_orders
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_usd) - 1) // count(*) OVER ())::INTEGER AS money_score
FROM (
    SELECT user_id, (DATE '2026-02-01' - max(order_date))::INTEGER AS recency_days, count(*) AS order_count,
           round(sum(revenue_usd), 2) AS revenue_usd
    FROM clean_orders
    WHERE user_id IS NOT NULL AND order_date <= DATE '2026-02-01'
    GROUP BY ALL
)
