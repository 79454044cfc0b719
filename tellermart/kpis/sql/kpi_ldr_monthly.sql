SELECT
    *,
    (round(10000 * total_outstanding_loans / nullif(total_deposits, 0)) / 100)::DECIMAL(18, 2)
        AS ldr_pct,
    CASE
        WHEN total_outstanding_loans / nullif(total_deposits, 0) > 0.80
            THEN 'Above Target — Review Liquidity'
        WHEN total_outstanding_loans / nullif(total_deposits, 0) >= 0.70 THEN 'Within Target'
        ELSE 'Below Target — Underutilized'
    END AS ldr_status
FROM (
    SELECT
        strftime(day, '%Y-%m') AS report_month,
        sum(lent) AS total_outstanding_loans,
        sum(paid_in) AS total_deposits
    FROM (
        SELECT origination_date AS day, outstanding_balance AS lent
        FROM corrected_loans
        WHERE loan_status NOT IN ('Paid Off', 'Written Off')
        UNION ALL BY NAME
        SELECT transaction_date AS day, amount AS paid_in FROM completed_deposits
    )
    GROUP BY ALL
    HAVING count(lent) > 0 AND count(paid_in) > 0
)
