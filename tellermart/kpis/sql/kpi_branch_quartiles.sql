SELECT
    *,
    (ntile(4) OVER (ORDER BY avg_attainment DESC, branch_id, region, state))::INT
        AS performance_quartile,
    percent_rank() OVER (ORDER BY avg_attainment DESC) AS performance_percentile
FROM (
    SELECT
        branch_id,
        region,
        state,
        sum(10000 * deposit_attainment) / (10000 * count(*)) AS avg_attainment,
        avg(csat_score) AS avg_csat,
        sum(loan_originations)::BIGINT AS total_loan_originations
    FROM branch_performance
    WHERE report_month >= '2025-09'
    GROUP BY ALL
)
