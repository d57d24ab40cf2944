-- uses: clean_customers
SELECT *
FROM clean_customers
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY signup_date NULLS LAST, first_touch_channel NULLS LAST) = 1
