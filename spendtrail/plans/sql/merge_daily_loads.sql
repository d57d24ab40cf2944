-- uses: campaign_activity, attribute_same_day
SELECT date, campaign_id, ifnull(max(spend_usd), 0) AS spend_usd, ifnull(max(impressions), 0) AS impressions,
       ifnull(max(clicks), 0) AS clicks, ifnull(max(buyers), 0) AS buyers, max(revenue_usd) AS revenue_usd
FROM campaign_activity LEFT JOIN attribute_same_day USING (date, campaign_id)
WHERE date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL
