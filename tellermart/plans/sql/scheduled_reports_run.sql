WITH days AS (
    SELECT DATE '2026-01-01' + unnest(range(90))::INT AS due_date
),
entries (report, due_date, row_key, amount) AS (
    SELECT
        'report_fraud_summary',
        due_date,
        [flag_category, detection_method, investigation_status],
        flagged_amount
    FROM days LEFT JOIN risk_fraud_flags ON flag_date = due_date
    UNION ALL
    SELECT
        'report_loan_risk',
        due_date,
        [
            loan_type, region, risk_tier::VARCHAR, sign(days_past_due)::VARCHAR,
            least(greatest(days_past_due, 0) // 30, 3)::VARCHAR
        ],
        outstanding_balance
    FROM days LEFT JOIN (corrected_loans JOIN first_customers USING (customer_id))
        ON loan_status <> 'Paid Off' AND origination_date <= due_date
    WHERE dayname(due_date) = 'Sunday'
    UNION ALL
    SELECT
        'report_branch_performance',
        due_date,
        [branch_id, branch_performance.region],
        actual_deposits
    FROM days LEFT JOIN (branch_performance JOIN branches USING (branch_id))
        ON is_active = 1 AND report_month = strftime(due_date, '%Y-%m')
    WHERE due_date = last_day(due_date)
)
SELECT
    report,
    due_date,
    count(DISTINCT row_key) FILTER (amount IS NOT NULL) AS row_count,
    count(amount) AS record_count,
    coalesce(sum(amount), 0) AS control_total
FROM entries
GROUP BY 1, 2
