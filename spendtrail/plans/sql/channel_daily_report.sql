-- uses: channel_daily_metrics
SELECT row_number() OVER (ORDER BY date DESC NULLS LAST, round(spend_usd, 2) DESC, channel NULLS FIRST) AS report_row, *
FROM channel_daily_metrics
