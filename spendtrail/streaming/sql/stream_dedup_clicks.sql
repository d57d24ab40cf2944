-- uses: clean_clicks
SELECT DISTINCT * EXCLUDE (event_date) FROM clean_clicks WHERE event_ts IS NOT NULL
