-- Monthly deposits with the least-squares line through them.
deposit_months AS (
    SELECT
        date_trunc('month', transaction_date) AS month,
        sum(amount) AS total_deposits,
        row_number() OVER (ORDER BY month) - 1 AS month_idx
    FROM completed_deposits
    GROUP BY month
),
deposit_trend AS (
    SELECT
        *,
        coalesce(
            covar_pop(total_deposits, month_idx) OVER () / nullif(var_pop(month_idx) OVER (), 0), 0
        ) AS slope,
        avg(total_deposits) OVER () - slope * avg(month_idx) OVER () AS intercept,
        total_deposits - intercept - slope * month_idx AS residual
    FROM deposit_months
),

-- The line's value in the six months after the last.
coming_months AS (
    SELECT month + to_months(step) AS future, intercept + slope * (month_idx + step) AS trend
    FROM (
        SELECT *, unnest(range(1, 7))::INT AS step
        FROM (FROM deposit_trend ORDER BY month DESC LIMIT 1)
    )
),

-- Both values of each pair of attributes, for customers who have all six. A row of nulls makes
-- sure that every pair occurs.
attribute_values AS (
    FROM (
        FROM (
            SELECT
                customer_id, credit_score, annual_income, num_products, risk_tier,
                is_digital_customer, age
            FROM unrounded_customers
        )
        WHERE COLUMNS(*) IS NOT NULL
        UNION ALL BY NAME
        SELECT NULL AS customer_id
    )
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (* EXCLUDE (customer_id)))
),
attribute_pairs AS (
    SELECT one.attribute AS col_a, other.attribute AS col_b, one.value AS a, other.value AS b
    FROM attribute_values one
    JOIN attribute_values other ON one.customer_id IS NOT DISTINCT FROM other.customer_id
)
