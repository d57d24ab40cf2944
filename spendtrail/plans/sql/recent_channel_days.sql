-- uses: channel_daily_metrics
SELECT * FROM channel_daily_metrics WHERE date >= DATE '2026-01-25'
