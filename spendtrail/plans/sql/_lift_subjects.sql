SELECT campaign_id, user_id, min(arm) AS arm, min(try_cast(assigned_date AS DATE)) AS assigned_date
FROM ad_holdouts
WHERE campaign_id IS NOT NULL AND user_id IS NOT NULL AND arm IN ('treatment', 'holdout')
  AND regexp_full_match(assigned_date, '\d{4}-\d\d-\d\d') AND assigned_date >= '0001'
  AND try_cast(assigned_date AS DATE) IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT ad_holdouts.arm) = 1
