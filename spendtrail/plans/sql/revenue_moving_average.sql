-- uses: daily_totals
SELECT date, revenue_usd, avg(revenue_usd) OVER (ORDER BY date NULLS FIRST ROWS 6 PRECEDING) AS revenue_usd_ma7
FROM daily_totals
