-- uses: channel_daily_metrics
WITH readings AS (
    SELECT date, channel, unnest(['spend_usd', 'impressions', 'clicks']) AS metric,
           unnest([round(spend_usd * 100), impressions * 100, clicks * 100]) AS hundredths
    FROM channel_daily_metrics
), judged AS (
    SELECT r.date, r.channel, r.metric, r.hundredths, median(near.hundredths) AS usual
    FROM readings AS r
    JOIN readings AS near
      ON near.channel IS NOT DISTINCT FROM r.channel AND near.metric = r.metric
     AND abs(near.date - r.date) IN (7, 14, 21)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT date, channel, metric, hundredths / 100 AS observed, usual / 100 AS baseline, hundredths / usual AS ratio,
       if(hundredths > usual, 'spike', 'dip') AS direction
FROM judged
WHERE usual > 0 AND (2 * hundredths >= 3 * usual OR 4 * hundredths <= 3 * usual)
