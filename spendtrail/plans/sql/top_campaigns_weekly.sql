-- uses: upsert_campaigns, clean_daily_spend, attribute_same_day
WITH earned AS (
    SELECT date_trunc('week', date)::DATE AS week_start, campaign_id, sum(revenue_usd) AS revenue_usd
    FROM attribute_same_day
    GROUP BY ALL
), spent AS (
    SELECT date_trunc('week', date)::DATE AS week_start, campaign_id, sum(spend_usd) AS amount
    FROM clean_daily_spend
    GROUP BY ALL
)
SELECT week_start, channel,
       row_number() OVER (
           PARTITION BY week_start, channel ORDER BY round(revenue_usd, 2) DESC, campaign_id
       )::INTEGER AS place,
       campaign_id, campaign_name, revenue_usd, ifnull(amount, 0) AS spend_usd,
       ifnull(revenue_usd / nullif(amount, 0), 0) AS roas
FROM earned JOIN upsert_campaigns USING (campaign_id) LEFT JOIN spent USING (week_start, campaign_id)
WHERE revenue_usd > 0
QUALIFY place <= 10
