-- uses: _typed_campaigns
SELECT *
FROM _typed_campaigns
QUALIFY row_number() OVER (
    PARTITION BY campaign_id
    ORDER BY load_date DESC, budget_usd DESC NULLS LAST, end_date DESC NULLS LAST, start_date DESC NULLS LAST,
             channel DESC NULLS LAST, objective DESC NULLS LAST, campaign_name DESC NULLS LAST
) = 1
