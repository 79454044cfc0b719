WITH closing AS (
    SELECT DISTINCT ON (customer_id) *
    FROM (SELECT *, 1 AS source FROM customer_updates UNION ALL SELECT *, 2 FROM first_customers)
    ORDER BY source, updated_at DESC, created_at DESC
)
SELECT
    closing.region,
    count(*) FILTER (opening.is_active = 1) AS opening_active,
    count(*) FILTER (opening.is_active IS NULL AND closing.is_active = 1) AS acquired,
    count(*) FILTER (opening.is_active <> 1 AND closing.is_active = 1) AS reactivated,
    count(*) FILTER (opening.is_active = 1 AND closing.is_active <> 1) AS churned,
    opening_active + acquired + reactivated - churned AS closing_active,
    100 * acquired / nullif(opening_active, 0) AS acquisition_rate_pct,
    100 * churned / nullif(opening_active, 0) AS churn_rate_pct
FROM closing LEFT JOIN first_customers opening USING (customer_id)
GROUP BY closing.region
