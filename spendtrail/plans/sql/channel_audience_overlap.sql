-- uses: clean_impressions, upsert_campaigns
WITH audiences AS (
    SELECT channel, list(DISTINCT user_id) AS users
    FROM clean_impressions JOIN upsert_campaigns USING (campaign_id)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT a.channel AS channel_a, b.channel AS channel_b, len(a.users) AS users_a, len(b.users) AS users_b,
       len(list_intersect(a.users, b.users)) AS shared_users,
       shared_users / (users_a + users_b - shared_users) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.channel < b.channel
