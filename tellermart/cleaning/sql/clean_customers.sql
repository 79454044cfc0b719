WITH corrected AS (
    SELECT * REPLACE (
        coalesce(occupation, 'Unknown') AS occupation,
        CASE WHEN age IS NOT NULL THEN least(greatest(age, 18), 100) END AS age
    )
    FROM filled_customers
)
SELECT corrected.* REPLACE (
    if(
        corrected IS DISTINCT FROM first_customers,
        TIMESTAMP '2026-04-01 06:00:00',
        corrected.updated_at
    ) AS updated_at
)
FROM corrected JOIN first_customers USING (customer_id)
