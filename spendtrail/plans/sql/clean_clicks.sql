-- uses: _typed_events
SELECT * EXCLUDE (table_name, load_date) FROM _typed_events WHERE table_name = 'ad_clicks'
