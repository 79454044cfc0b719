WITH products (business_line, product, volume, est_revenue) AS (
    SELECT 'loans', product_line, total_outstanding, est_annual_interest_income::DECIMAL(38, 6)
    FROM ${kpi_revenue_by_product}
    UNION ALL
    SELECT 'cards', card_type, sum(current_balance), sum(annual_fee)::DECIMAL(38, 6)
    FROM first_cards
    WHERE is_active = 1 AND payment_status NOT IN ('Charge-Off', 'Closed')
    GROUP BY card_type
    UNION ALL
    SELECT 'deposits', 'All', sum(actual_deposits), (0.032 * sum(actual_deposits))::DECIMAL(38, 6)
    FROM branch_performance
    WHERE report_month BETWEEN '2025-04' AND '2026-03'
    HAVING count(*) > 0
)
SELECT
    *,
    sum(est_revenue) OVER (PARTITION BY business_line) AS line_revenue,
    100 * est_revenue / nullif(sum(est_revenue) OVER (), 0) AS product_share_pct,
    100 * line_revenue / nullif(sum(est_revenue) OVER (), 0) AS line_share_pct
FROM products
