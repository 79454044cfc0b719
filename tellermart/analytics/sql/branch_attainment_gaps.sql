WITH units AS (
    SELECT region, avg(deposit_attainment) AS attainment
    FROM branch_performance
    WHERE report_month >= '2025-09'
    GROUP BY branch_id, region, state
)
SELECT
    breakdown,
    label,
    count(*) AS branch_count,
    min(attainment) AS min_attainment,
    max(attainment) AS max_attainment,
    avg(attainment) AS avg_attainment,
    max(avg_attainment) OVER (PARTITION BY breakdown) - avg_attainment AS gap_to_best
FROM (
    SELECT 'region' AS breakdown, region AS label, attainment FROM units
    UNION ALL
    SELECT 'quartile', (ntile(4) OVER (ORDER BY attainment DESC))::VARCHAR, attainment FROM units
)
GROUP BY breakdown, label
