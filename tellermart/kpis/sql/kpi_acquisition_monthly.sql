WITH opened AS (
    SELECT region, date_trunc('month', account_open_date) AS month FROM first_customers
),
months AS (
    SELECT
        region,
        unnest(generate_series(min(month), (SELECT max(month) FROM opened), INTERVAL 1 MONTH))
            AS shown
    FROM opened
    GROUP BY region
)
SELECT
    region,
    strftime(shown, '%Y-%m') AS open_month,
    count(*) FILTER (month = shown) AS new_customers,
    count(*) FILTER (month < shown) AS earlier_customers,
    100 * new_customers / nullif(earlier_customers, 0) AS acquisition_rate_pct,
    acquisition_rate_pct >= 2 AS on_target
FROM months JOIN opened USING (region)
GROUP BY 1, 2
