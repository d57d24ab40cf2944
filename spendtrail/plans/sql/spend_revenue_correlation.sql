-- uses: daily_totals
SELECT nullif(corr(spend_usd, revenue_usd), 'NaN'::DOUBLE) AS corr_spend_revenue FROM daily_totals
