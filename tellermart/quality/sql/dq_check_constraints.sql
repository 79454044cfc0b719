WITH checks (table_name, total_rows, broken) AS (
    SELECT 'bank_customers', count(*), MAP {
        'risk_tier': count(*) FILTER (risk_tier < 1 OR risk_tier > 5),
        'credit_score': count(*) FILTER (credit_score < 300 OR credit_score > 850),
        'age': count(*) FILTER (age < 18 OR age > 100)
    } FROM bank_customers
    UNION ALL
    SELECT 'branches', count(*), MAP {
        'branch_type': count(*) FILTER (
            branch_type NOT IN ('Full Service', 'Drive-Through', 'In-Store', 'Corporate')
        )
    } FROM branches
    UNION ALL
    SELECT 'bank_transactions', count(*), MAP {
        'amount': count(*) FILTER (amount <= 0),
        'status': count(*) FILTER (status NOT IN ('Completed', 'Pending', 'Reversed', 'Failed'))
    } FROM bank_transactions
    UNION ALL
    SELECT 'loans', count(*), MAP {
        'loan_status': count(*) FILTER (loan_status NOT IN (
            'Current', '30-59 DPD', '60-89 DPD', '90+ DPD', 'Default', 'Paid Off', 'Written Off'
        )),
        'days_past_due': count(*) FILTER (days_past_due < 0),
        'loan_amount': count(*) FILTER (loan_amount <= 0)
    } FROM loans
    UNION ALL
    SELECT 'credit_cards', count(*), MAP {
        'utilization_rate': count(*) FILTER (utilization_rate < 0 OR utilization_rate > 1),
        'credit_limit': count(*) FILTER (credit_limit <= 0),
        'payment_status': count(*) FILTER (
            payment_status NOT IN ('Current', '30 DPD', '60 DPD', '90+ DPD', 'Charge-Off', 'Closed')
        )
    } FROM credit_cards
    UNION ALL
    SELECT 'risk_fraud_flags', count(*), MAP {
        'investigation_status': count(*) FILTER (investigation_status NOT IN (
            'Under Review', 'Confirmed Fraud', 'False Positive', 'Pending'
        )),
        'loss_amount': count(*) FILTER (loss_amount < 0)
    } FROM risk_fraud_flags
)
SELECT
    table_name,
    unnest(map_keys(broken)) AS column_name,
    total_rows,
    unnest(map_values(broken)) AS violations
FROM checks
