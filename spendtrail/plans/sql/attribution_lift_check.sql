-- uses: holdout_incrementality, upsert_campaigns, _multi_touch_credits, _view_through_orders
WITH credits AS (
    SELECT 'same_day' AS rule, user_id, order_date, campaign_id, revenue_usd AS amount
    FROM clean_orders
    JOIN (SELECT DISTINCT user_id, event_date AS order_date, campaign_id FROM clean_clicks) USING (user_id, order_date)
    UNION ALL SELECT 'last_click', user_id, order_date, campaign_id, revenue_usd FROM _last_click_orders
    UNION ALL SELECT 'view_through', user_id, order_date, last_seen, revenue_usd FROM _view_through_orders
    UNION ALL SELECT 'first_touch', user_id, order_date, campaign_id, first_touch_usd FROM _multi_touch_credits
    UNION ALL SELECT 'linear', user_id, order_date, campaign_id, linear_usd FROM _multi_touch_credits
    UNION ALL SELECT 'time_decay', user_id, order_date, campaign_id, time_decay_usd FROM _multi_touch_credits
), credited AS (
    SELECT campaign_id, rule, sum(amount) AS amount
    FROM _lift_subjects JOIN credits USING (campaign_id, user_id)
    WHERE arm = 'treatment' AND order_date BETWEEN assigned_date AND assigned_date + 13
    GROUP BY ALL
), tested AS (
    SELECT *, unnest(['same_day', 'last_click', 'view_through', 'first_touch', 'linear', 'time_decay']) AS rule
    FROM holdout_incrementality LEFT JOIN upsert_campaigns USING (campaign_id)
    WHERE treated_users > 0 AND holdout_users > 0
)
SELECT channel, rule, count(*) AS campaign_count, sum(treated_users)::BIGINT AS treated_users,
       sum(incremental_revenue_usd) AS incremental_revenue_usd, ifnull(sum(amount), 0) AS credited_usd,
       if(credited_usd > 0, sum(tested.incremental_revenue_usd) / credited_usd, NULL) AS correction_factor
FROM tested LEFT JOIN credited USING (campaign_id, rule)
GROUP BY channel, rule
