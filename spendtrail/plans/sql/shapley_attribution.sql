-- uses: clean_impressions, clean_orders, upsert_campaigns
WITH players(channel, flag) AS (
    VALUES ('search', 1), ('social', 2), ('email', 4), ('display', 8), ('affiliate', 16)
), people AS (
    SELECT user_id, bit_or(flag) AS mix
    FROM clean_impressions JOIN upsert_campaigns USING (campaign_id) JOIN players USING (channel)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), worths AS (
    SELECT mix, ifnull(count(buyer) / nullif(count(user_id), 0), 0) AS worth
    FROM range(32) AS mixes(mix)
    LEFT JOIN people USING (mix)
    LEFT JOIN (SELECT DISTINCT user_id AS buyer FROM clean_orders) ON buyer = user_id
    GROUP BY mix
)
SELECT channel,
       (SELECT count(*) FROM people WHERE people.mix & flag > 0) AS exposed_users,
       sum((joined.worth - rest.worth) * factorial(bit_count(rest.mix)) * factorial(4 - bit_count(rest.mix)) / 120)
           AS shapley_value
FROM players
JOIN worths AS rest ON rest.mix & flag = 0
JOIN worths AS joined ON joined.mix = rest.mix + flag
GROUP BY channel, flag
