-- uses: _typed_campaigns
WITH per_load AS (
    SELECT *, (campaign_name, channel, start_date, end_date, budget_usd, objective) AS terms
    FROM _typed_campaigns
    QUALIFY row_number() OVER (
        PARTITION BY campaign_id, load_date
        ORDER BY budget_usd DESC NULLS LAST, end_date DESC NULLS LAST, start_date DESC NULLS LAST,
                 channel DESC NULLS LAST, objective DESC NULLS LAST, campaign_name DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT *
    FROM per_load
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY campaign_id ORDER BY load_date)
)
SELECT * EXCLUDE (terms, load_date), row_number() OVER by_load::INTEGER AS version, load_date AS valid_from,
       lead(load_date) OVER by_load AS valid_until
FROM changes
WINDOW by_load AS (PARTITION BY campaign_id ORDER BY load_date)
