SELECT campaign_id, campaign_name, channel,
       CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') AND start_date >= '0001'
            THEN try_cast(start_date AS DATE) END AS start_date,
       CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') AND end_date >= '0001'
            THEN try_cast(end_date AS DATE) END AS end_date,
       CASE WHEN NOT isnan(budget_usd) THEN budget_usd END AS budget_usd,
       objective, load_date
FROM ad_campaigns
