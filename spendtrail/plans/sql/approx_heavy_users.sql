SELECT user_id, impressions, impressions / total_impressions AS impression_share, total_impressions
FROM (
    SELECT user_id, count(*) AS impressions, sum(count(*)) OVER ()::BIGINT AS total_impressions
    FROM ad_impressions
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
WHERE impressions * 2000 >= total_impressions
