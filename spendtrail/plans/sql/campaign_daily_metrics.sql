-- uses: campaign_activity, attribute_same_day
SELECT date, campaign_id, channel,
       ifnull(a.spend_usd, 0) AS spend_usd, ifnull(a.impressions, 0) AS impressions, ifnull(a.clicks, 0) AS clicks,
       if(a.impressions IS NULL, 0, a.clicks / a.impressions) AS ctr,
       revenue_usd,
       if(a.clicks IS NULL, 0, buyers / a.clicks) AS cvr,
       ifnull(revenue_usd / nullif(a.spend_usd, 0), 0) AS roas
FROM campaign_activity AS a LEFT JOIN attribute_same_day USING (date, campaign_id)
