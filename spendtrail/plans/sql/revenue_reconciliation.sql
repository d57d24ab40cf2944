-- uses: clean_orders, clean_clicks
SELECT order_date AS date, count(*) AS order_count, sum(revenue_usd) AS booked_usd,
       sum(if(campaigns = 0, revenue_usd, 0)) AS unattributed_usd,
       sum(if(campaigns > 1, revenue_usd * (campaigns - 1), 0)) AS overcounted_usd,
       sum(revenue_usd * campaigns) AS credited_usd
FROM (
    SELECT o.*, (SELECT count(DISTINCT campaign_id) FROM clean_clicks AS c
                 WHERE c.user_id = o.user_id AND c.event_date = o.order_date) AS campaigns
    FROM clean_orders AS o
)
GROUP BY ALL
