SELECT campaign_id,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS date,
       spend_usd, load_date
FROM ad_spend
