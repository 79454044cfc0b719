WITH traffic AS (
    SELECT
        branch_id,
        strftime(transaction_date, '%Y-%m') AS report_month,
        branch_type,
        count(*) AS txn_count,
        sum(amount) AS txn_volume,
        count(DISTINCT customer_id) AS customer_count
    FROM first_transactions JOIN branches USING (branch_id)
    WHERE status = 'Completed'
    GROUP BY ALL
),
reported AS (
    SELECT DISTINCT ON (branch_id, report_month) * FROM branch_performance ORDER BY perf_id DESC
)
SELECT
    traffic.*,
    avg(txn_count) OVER peers AS peer_avg_txn_count,
    (rank() OVER (peers ORDER BY txn_count DESC))::INT AS peer_rank,
    deposit_attainment
FROM traffic LEFT JOIN reported USING (branch_id, report_month)
WINDOW peers AS (PARTITION BY branch_type, report_month)
