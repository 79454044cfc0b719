SELECT *, count(*) AS row_count
FROM (
    SELECT 'bank_customers', 'customer_segment', customer_segment FROM bank_customers
    WHERE customer_segment NOT IN ('Mass Market', 'Emerging Affluent', 'Affluent', 'High Net Worth')
    UNION ALL
    SELECT 'bank_transactions', 'transaction_type', transaction_type FROM bank_transactions
    WHERE transaction_type NOT IN (
        'Deposit', 'Withdrawal', 'Transfer', 'Bill Payment', 'POS Purchase', 'ATM Withdrawal',
        'Wire Transfer', 'Direct Deposit'
    )
    UNION ALL
    SELECT 'bank_transactions', 'channel', channel FROM bank_transactions
    WHERE channel NOT IN (
        'Branch', 'ATM', 'Mobile App', 'Online Banking', 'Telephone', 'Unknown Channel'
    )
    UNION ALL
    SELECT 'bank_transactions', 'currency', currency FROM bank_transactions WHERE currency <> 'USD'
    UNION ALL
    SELECT 'loans', 'loan_type', loan_type FROM loans
    WHERE loan_type NOT IN (
        'Personal Loan', 'Auto Loan', 'Mortgage', 'Home Equity Loan', 'Student Loan',
        'Small Business Loan'
    )
    UNION ALL
    SELECT 'credit_cards', 'card_type', card_type FROM credit_cards
    WHERE card_type NOT IN ('Standard', 'Rewards', 'Platinum', 'Business', 'Secured')
    UNION ALL
    SELECT 'risk_fraud_flags', 'flag_category', flag_category FROM risk_fraud_flags
    WHERE flag_category NOT IN (
        'Account Takeover', 'Card Not Present', 'Identity Theft', 'Synthetic Identity',
        'Transaction Velocity', 'Unusual Geography', 'Money Laundering Suspicion', 'Structuring'
    )
    UNION ALL
    SELECT 'risk_fraud_flags', 'detection_method', detection_method FROM risk_fraud_flags
    WHERE detection_method NOT IN ('Rules Engine', 'ML Model', 'Manual Review', 'Customer Report')
) strays (table_name, column_name, found_value)
GROUP BY ALL
