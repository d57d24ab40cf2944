-- uses: campaign_day_spend, attribute_same_day
WITH calendar AS (
    SELECT campaign_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM campaign_day_spend
    WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id
), days AS (
    SELECT campaign_id, date, ifnull(spend_usd, 0) AS spend_usd, ifnull(revenue_usd, 0) AS revenue_usd
    FROM calendar
    LEFT JOIN campaign_day_spend USING (campaign_id, date)
    LEFT JOIN attribute_same_day USING (campaign_id, date)
)
SELECT d.*, sum(w.spend_usd) AS spend_7d, sum(w.revenue_usd) AS revenue_7d,
       ifnull(sum(w.revenue_usd) / nullif(sum(w.spend_usd), 0), 0) AS roas_7d, avg(w.revenue_usd) AS revenue_ma7
FROM days AS d JOIN days AS w ON w.campaign_id = d.campaign_id AND w.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
