-- uses: _typed_events, upsert_campaigns
SELECT if(subset = '', 'all', subset) AS grouped_by, * EXCLUDE (subset),
       ifnull(clicks / nullif(impressions, 0), 0) AS ctr
FROM (
    SELECT concat_ws(',', if(grouping(channel) = 0, 'channel', NULL),
                     if(grouping(device) = 0, 'device', NULL),
                     if(grouping(country) = 0, 'country', NULL),
                     if(grouping(placement) = 0, 'placement', NULL)) AS subset,
           channel, device, country, placement,
           count(*) FILTER (table_name = 'ad_impressions') AS impressions,
           count(*) FILTER (table_name = 'ad_clicks') AS clicks
    FROM _typed_events LEFT JOIN upsert_campaigns USING (campaign_id)
    GROUP BY CUBE (channel, device, country, placement)
    HAVING count(*) > 0
)
