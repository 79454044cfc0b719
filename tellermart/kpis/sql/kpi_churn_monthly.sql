WITH months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(updated_at)), max(updated_at), INTERVAL 1 MONTH
    )) AS month
    FROM customer_updates
),
versions AS (
    SELECT * REPLACE ('-infinity'::TIMESTAMP AS updated_at) FROM first_customers
    UNION ALL
    FROM customer_updates
),
states AS (
    SELECT
        month,
        arg_max(region, (updated_at, created_at)) FILTER (updated_at < month) AS region,
        arg_max(is_active, (updated_at, created_at)) FILTER (updated_at < month) AS opened,
        arg_max(is_active, (updated_at, created_at)) AS closed
    FROM months JOIN versions ON updated_at < month + INTERVAL 1 MONTH
    GROUP BY month, customer_id
    HAVING opened = 1
),
counts (month, breakdown, region, opening_active, churned) AS (
    SELECT month, 'region', region, count(*), count(*) FILTER (closed <> 1)
    FROM states
    GROUP BY 1, 3
    UNION ALL
    SELECT month, 'total', 'All', count(opened), count(*) FILTER (closed <> 1)
    FROM months LEFT JOIN states USING (month)
    GROUP BY 1
)
SELECT
    strftime(month, '%Y-%m') AS report_month,
    * EXCLUDE (month),
    100 * churned / nullif(opening_active, 0) AS churn_rate_pct,
    churn_rate_pct <= 1.5 AS on_target
FROM counts
