-- uses: clean_daily_spend
SELECT date, campaign_id, sum(spend_usd) AS spend_usd FROM clean_daily_spend GROUP BY ALL
