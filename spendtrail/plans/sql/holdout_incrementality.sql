-- uses: _lift_subjects, clean_orders
WITH outcomes AS (
    SELECT campaign_id, s.user_id, arm = 'treatment' AS is_treated,
           count(revenue_usd) AS orders, ifnull(sum(revenue_usd), 0) AS revenue
    FROM _lift_subjects AS s
    LEFT JOIN clean_orders AS o ON o.user_id = s.user_id AND order_date BETWEEN assigned_date AND assigned_date + 13
    GROUP BY ALL
)
SELECT campaign_id,
       count(*) FILTER (is_treated) AS treated_users,
       count(*) FILTER (NOT is_treated) AS holdout_users,
       sum(if(is_treated, orders, 0))::BIGINT AS treated_orders,
       sum(if(is_treated, 0, orders))::BIGINT AS holdout_orders,
       sum(if(is_treated, revenue, 0)) AS treated_revenue_usd,
       sum(if(is_treated, 0, revenue)) AS holdout_revenue_usd,
       treated_users * (avg(orders) FILTER (is_treated) - avg(orders) FILTER (NOT is_treated)) AS incremental_orders,
       treated_users * (avg(revenue) FILTER (is_treated) - avg(revenue) FILTER (NOT is_treated))
           AS incremental_revenue_usd,
       treated_users * sqrt(var_samp(orders) FILTER (is_treated) / treated_users
                            + var_samp(orders) FILTER (NOT is_treated) / holdout_users) AS orders_standard_error
FROM outcomes
GROUP BY campaign_id
