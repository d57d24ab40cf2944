-- uses: upsert_campaigns, clean_daily_spend
WITH spent AS (
    SELECT campaign_id, date, spend_usd AS amount,
           round(sum(spend_usd) OVER (PARTITION BY campaign_id ORDER BY date), 2) AS so_far
    FROM clean_daily_spend
    WHERE date <= DATE '2026-02-01'
), totals AS (
    SELECT campaign_id, budget_usd, ifnull(sum(amount), 0) AS spend_usd,
           CASE WHEN start_date <= end_date
                THEN ifnull(sum(amount) FILTER (date NOT BETWEEN start_date AND end_date), 0) END AS out_of_flight_usd,
           CASE WHEN start_date <= end_date AND budget_usd > 0
                THEN budget_usd * greatest(least(end_date, DATE '2026-02-01') - start_date + 1, 0)
                     / (end_date - start_date + 1) END AS planned_usd,
           min(date) FILTER (budget_usd > 0 AND so_far >= budget_usd) AS exhausted_date
    FROM upsert_campaigns LEFT JOIN spent USING (campaign_id)
    GROUP BY campaign_id, budget_usd, start_date, end_date
)
SELECT * EXCLUDE (exhausted_date), spend_usd / nullif(planned_usd, 0) AS pace, exhausted_date FROM totals
