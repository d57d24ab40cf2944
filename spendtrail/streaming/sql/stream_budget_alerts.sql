-- uses: clean_daily_spend, upsert_campaigns
SELECT campaign_id, threshold_pct, channel, budget_usd, budget_usd * threshold_pct / 100 AS threshold_usd
FROM (SELECT *, unnest([50, 80, 100]) AS threshold_pct FROM upsert_campaigns WHERE budget_usd > 0)
JOIN (SELECT campaign_id, sum(round(spend_usd * 100)) AS spent_cents FROM clean_daily_spend GROUP BY ALL)
    USING (campaign_id)
WHERE spent_cents * 100 >= threshold_pct * round(budget_usd * 100)
