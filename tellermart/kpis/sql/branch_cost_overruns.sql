WITH months AS (
    SELECT
        branch_id,
        report_month,
        sum(operating_expenses) AS expenses,
        0.032 * sum(actual_deposits) AS est_revenue,
        expenses - 0.58 * est_revenue AS excess
    FROM branch_performance
    GROUP BY 1, 2
),
runs AS (
    SELECT
        *, count(*) FILTER (excess <= 0) OVER (PARTITION BY branch_id ORDER BY report_month) AS run
    FROM months
)
SELECT
    branch_id,
    report_month,
    branch_name,
    branch_type,
    region,
    expenses AS operating_expenses,
    est_revenue,
    round(excess, 2) AS overrun_amount,
    expenses / nullif(est_revenue, 0) AS cost_to_income,
    row_number() OVER (PARTITION BY branch_id, run ORDER BY report_month) AS months_running,
    rank() OVER (PARTITION BY report_month ORDER BY overrun_amount DESC) AS overrun_rank
FROM runs LEFT JOIN branches USING (branch_id)
WHERE excess > 0
