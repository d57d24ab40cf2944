-- uses: daily_totals
SELECT (dayofweek(date) + 1)::INTEGER AS dow, strftime(date, '%a') AS weekday,
       avg(revenue_usd) AS avg_revenue, avg(spend_usd) AS avg_spend, avg(clicks) AS avg_clicks
FROM daily_totals
GROUP BY ALL
