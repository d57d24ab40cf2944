-- uses: channel_daily_metrics
SELECT channel, count(*) AS days, sum(COLUMNS('_usd$')), avg(ctr) AS avg_ctr, avg(roas) AS avg_roas
FROM channel_daily_metrics
GROUP BY ALL
