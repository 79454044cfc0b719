WITH used AS (
    FROM first_transactions JOIN first_customers USING (customer_id)
    WHERE status = 'Completed' AND transaction_date BETWEEN '2025-04-01' AND '2026-03-31'
),
lagging AS (
    SELECT
        region,
        count(*) AS total,
        count(*) FILTER (channel IN ('Mobile App', 'Online Banking')) AS digital,
        (68 * total + 99) // 100 - digital AS shortfall
    FROM used
    GROUP BY region
    HAVING 100 * digital < 65 * total
),
visitors AS (
    SELECT customer_id, region, count(*) AS branch_txns
    FROM used
    WHERE channel = 'Branch' AND is_active = 1
    GROUP BY 1, 2
)
SELECT
    customer_id,
    region,
    row_number() OVER queue AS priority,
    branch_txns,
    digital / total AS region_adoption,
    shortfall,
    (digital + sum(branch_txns) OVER queue) / total AS projected_adoption
FROM visitors JOIN lagging USING (region)
WINDOW queue AS (PARTITION BY region ORDER BY branch_txns DESC, customer_id)
QUALIFY sum(branch_txns) OVER queue - branch_txns < shortfall
