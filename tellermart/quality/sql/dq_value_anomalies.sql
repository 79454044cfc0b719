SELECT 'outlier_amount' AS rule, transaction_id AS record_id, amount::DECIMAL(20, 4) AS found_value
FROM first_transactions
WHERE amount > 500000
UNION ALL
SELECT 'bad_age', customer_id, age FROM first_customers WHERE age NOT BETWEEN 18 AND 100
UNION ALL
SELECT 'negative_balance', loan_id, outstanding_balance
FROM first_loans
WHERE outstanding_balance < 0
UNION ALL
SELECT 'over_limit', card_id, utilization_rate FROM first_cards WHERE utilization_rate > 1
