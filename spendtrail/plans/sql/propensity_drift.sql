-- uses: propensity_training_set
WITH readings AS (
    SELECT date, date_trunc('week', date)::DATE AS week_start,
           unnest(['impressions', 'clicks', 'converted']) AS feature,
           unnest([if(n < 4, n, floor(log2(n)) + 2) FOR n IN [ifnull(impressions, 0), ifnull(clicks, 0), converted]])
               AS bin
    FROM (SELECT DISTINCT * FROM propensity_training_set WHERE user_id IS NOT NULL AND date IS NOT NULL)
), shares AS (
    SELECT week_start, feature, count(*) AS user_days, avg((bin = each_bin)::INTEGER) AS in_week,
           (SELECT avg((r.bin = each_bin)::INTEGER) FROM readings AS r
            WHERE r.feature = readings.feature AND r.date <= DATE '2026-01-18') AS in_training
    FROM readings JOIN (SELECT DISTINCT feature, bin AS each_bin FROM readings) USING (feature)
    GROUP BY week_start, feature, each_bin
)
SELECT week_start, feature, user_days,
       sum((greatest(in_week, 1e-4) - greatest(in_training, 1e-4))
           * ln(greatest(in_week, 1e-4) / greatest(in_training, 1e-4))) FILTER (in_training IS NOT NULL)
           AS stability_index
FROM shares
GROUP BY ALL
