-- uses: click_touches, user_day_revenue
SELECT date, campaign_id, count(user_id) AS clickers, count(revenue_usd) AS buyers, sum(revenue_usd) AS revenue_usd
FROM click_touches LEFT JOIN user_day_revenue USING (date, user_id)
GROUP BY ALL
