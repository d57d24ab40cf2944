-- uses: _typed_campaigns
SELECT * EXCLUDE (load_date) FROM _typed_campaigns
