SELECT
    customer_id,
    coalesce(
        (COLUMNS(* EXCLUDE (customer_id)) - avg(COLUMNS(* EXCLUDE (customer_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (customer_id))) OVER (), 0),
        0
    ) AS 'z_\0'
FROM (
    SELECT customer_id, credit_score, annual_income, num_products, risk_tier, is_digital_customer
    FROM unrounded_customers
    WHERE credit_score IS NOT NULL AND annual_income IS NOT NULL
)
