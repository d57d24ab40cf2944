-- uses: _typed_spend
SELECT campaign_id, date, spend_usd FROM _typed_spend WHERE spend_usd >= 0 AND NOT isnan(spend_usd)
