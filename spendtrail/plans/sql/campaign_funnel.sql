-- uses: clean_impressions, clean_clicks, clean_orders
WITH seen AS (
    SELECT campaign_id, user_id, min(event_ts) AS first_ts
    FROM clean_impressions
    WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY ALL
), funnel AS (
    SELECT s.campaign_id, count(DISTINCT s.user_id) AS reached, count(DISTINCT c.user_id) AS clicked,
           count(DISTINCT o.user_id) AS bought
    FROM seen AS s
    LEFT JOIN clean_clicks AS c ON c.user_id = s.user_id AND c.campaign_id = s.campaign_id AND c.event_ts >= s.first_ts
    LEFT JOIN clean_orders AS o ON o.user_id = c.user_id AND o.order_date BETWEEN c.event_date AND c.event_date + 7
    GROUP BY ALL
)
SELECT *, clicked / reached AS click_rate, ifnull(bought / nullif(clicked, 0), 0) AS buy_rate FROM funnel
