FROM (
    SELECT
        col_a AS attribute,
        col_b,
        CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS r
    FROM attribute_pairs
    GROUP BY ALL
)
PIVOT (max(r) FOR col_b IN (
    'credit_score', 'annual_income', 'num_products', 'risk_tier', 'is_digital_customer', 'age'
))
