WITH figures AS (
    SELECT
        branch_id,
        city,
        branches.state,
        branch_performance.region,
        branch_type,
        sum(10000 * deposit_attainment) / (100 * count(*)) AS avg_attainment_pct,
        sum(actual_deposits) AS total_actual_deposits,
        sum(deposit_target) AS total_deposit_target,
        sum(new_accounts_opened)::BIGINT AS total_new_accounts,
        sum(loan_originations)::BIGINT AS total_loan_originations,
        avg(csat_score) AS avg_csat,
        100 * avg(sla_adherence_rate) AS avg_sla_pct
    FROM branch_performance JOIN branches USING (branch_id)
    WHERE report_month >= '2025-09' AND is_active = 1
    GROUP BY ALL
)
SELECT
    this.*,
    (1 + count(*) FILTER (other.avg_attainment_pct > this.avg_attainment_pct))::INT AS regional_rank
FROM figures this JOIN figures other USING (region)
GROUP BY ALL
