WITH revenues AS (
    SELECT
        customer_id,
        customer_segment,
        risk_tier,
        (
            SELECT coalesce(sum(outstanding_balance * interest_rate), 0)::DECIMAL(30, 6)
            FROM corrected_loans
            WHERE customer_id = holder.customer_id
                AND loan_status NOT IN ('Paid Off', 'Written Off')
        ) AS loan_interest,
        (
            SELECT coalesce(sum(annual_fee), 0)::DECIMAL(28, 2)
            FROM first_cards
            WHERE customer_id = holder.customer_id
                AND is_active = 1 AND payment_status NOT IN ('Charge-Off', 'Closed')
        ) AS card_fees,
        (
            SELECT coalesce(0.032 * sum(amount), 0)::DECIMAL(30, 5)
            FROM completed_deposits
            WHERE customer_id = holder.customer_id
                AND transaction_date BETWEEN '2025-04-01' AND '2026-03-31'
        ) AS deposit_margin,
        greatest(date_diff('month', account_open_date, DATE '2026-03-31'), 0) AS tenure
    FROM first_customers holder
    WHERE is_active = 1
)
SELECT
    * EXCLUDE (tenure),
    loan_interest + card_fees + deposit_margin AS annual_revenue,
    tenure AS tenure_months,
    annual_revenue * tenure / 12 AS lifetime_value,
    rank() OVER (ORDER BY annual_revenue DESC) AS value_rank,
    4 - 4 * (rank() OVER (ORDER BY annual_revenue) - 1) // count(*) OVER () AS value_tier
FROM revenues
