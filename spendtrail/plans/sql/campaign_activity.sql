-- uses: campaign_day_spend, campaign_day_impressions, campaign_day_clicks, clean_campaigns
SELECT date, campaign_id, channel, spend_usd, impressions, clicks
FROM (
    SELECT *
    FROM campaign_day_spend
    FULL JOIN campaign_day_impressions USING (date, campaign_id)
    FULL JOIN campaign_day_clicks USING (date, campaign_id)
)
LEFT JOIN clean_campaigns USING (campaign_id)
