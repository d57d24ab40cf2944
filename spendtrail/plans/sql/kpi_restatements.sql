-- uses: _typed_campaigns, _typed_spend, _typed_events, _typed_orders, channel_daily_metrics
WITH known_events AS (
    SELECT table_name, event_date AS date, campaign_id, user_id FROM _typed_events WHERE load_date <= DATE '2026-01-25'
), known_facts AS (
    SELECT date, campaign_id, spend_usd, 0 AS impressions, 0 AS clicks, NULL::DOUBLE AS revenue_usd
    FROM _typed_spend
    WHERE load_date <= DATE '2026-01-25' AND spend_usd >= 0 AND NOT isnan(spend_usd)
    UNION ALL
    SELECT date, campaign_id, 0, (table_name = 'ad_impressions')::INTEGER, (table_name = 'ad_clicks')::INTEGER, NULL
    FROM known_events
    UNION ALL
    SELECT date, campaign_id, 0, 0, 0, revenue_usd
    FROM (SELECT DISTINCT * FROM known_events WHERE table_name = 'ad_clicks' AND campaign_id IS NOT NULL)
    JOIN _typed_orders USING (user_id)
    WHERE order_date = date AND load_date <= DATE '2026-01-25' AND revenue_usd >= 0 AND NOT isnan(revenue_usd)
), published AS (
    SELECT date, channel, sum(COLUMNS('(spend|revenue)_usd')),
           sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM known_facts LEFT JOIN (FROM _typed_campaigns WHERE load_date <= DATE '2026-01-25') USING (campaign_id)
    GROUP BY ALL
)
SELECT ifnull(o.date, n.date) AS date, ifnull(o.channel, n.channel) AS channel,
       CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'revised' END AS change_kind,
       o.spend_usd AS old_spend_usd, n.spend_usd AS new_spend_usd,
       o.impressions AS old_impressions, n.impressions AS new_impressions,
       o.clicks AS old_clicks, n.clicks AS new_clicks,
       o.revenue_usd AS old_revenue_usd, n.revenue_usd AS new_revenue_usd
FROM published AS o FULL JOIN channel_daily_metrics AS n ON n.date = o.date AND n.channel IS NOT DISTINCT FROM o.channel
WHERE ifnull(o.date, n.date) <= DATE '2026-01-25'
  AND (round(o.spend_usd, 2), o.impressions, o.clicks, round(o.revenue_usd, 2))
      IS DISTINCT FROM (round(n.spend_usd, 2), n.impressions, n.clicks, round(n.revenue_usd, 2))
