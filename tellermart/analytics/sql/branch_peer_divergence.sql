WITH own AS (
    SELECT
        branch_id,
        branch_type,
        (10 * floor(branches.num_employees / 10))::BIGINT AS staff_band,
        sum(actual_deposits) AS actual,
        nullif(sum(deposit_target), 0) AS target,
        sum(new_accounts_opened) AS accounts,
        sum(loan_originations) AS lent,
        nullif(sum(branch_performance.num_employees), 0) AS heads
    FROM branches JOIN branch_performance USING (branch_id)
    WHERE is_active = 1 AND report_month >= '2025-09'
    GROUP BY ALL
)
SELECT
    branch_id,
    branch_type,
    staff_band,
    actual / target AS attainment,
    accounts / heads AS accounts_per_head,
    lent / heads AS loans_per_head,
    count(*) OVER peers AS peer_count,
    sum(actual) OVER peers / sum(target) OVER peers AS peer_attainment,
    sum(accounts) OVER peers / sum(heads) OVER peers AS peer_accounts_per_head,
    sum(lent) OVER peers / sum(heads) OVER peers AS peer_loans_per_head
FROM own
WINDOW peers AS (PARTITION BY branch_type, staff_band)
