-- uses: campaign_daily_metrics, clean_campaigns
SELECT date, campaign_id, campaign_name, clean_campaigns.channel, spend_usd, impressions, clicks, ctr, revenue_usd, roas
FROM campaign_daily_metrics JOIN clean_campaigns USING (campaign_id)
