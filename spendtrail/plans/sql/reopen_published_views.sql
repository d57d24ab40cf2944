-- uses: channel_kpis, campaign_performance, cohort_ltv
SELECT view_name, channel, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
       sum(spend_usd) AS spend_usd, sum(revenue_usd) AS revenue_usd
FROM (
    SELECT 'vw_channel_kpis' AS view_name, channel, date, spend_usd, revenue_usd FROM channel_kpis
    UNION ALL SELECT 'vw_campaign_performance', channel, date, spend_usd, revenue_usd FROM campaign_performance
    UNION ALL SELECT 'vw_ltv_by_cohort', channel, timezone('UTC', signup_week)::DATE, NULL, revenue_usd FROM cohort_ltv
)
GROUP BY ALL
