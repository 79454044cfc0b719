WITH adoption AS (
    SELECT
        region,
        strftime(transaction_date, '%Y-%m') AS report_month,
        count(*) FILTER (channel IN ('Mobile App', 'Online Banking')) / count(*) AS rate
    FROM first_transactions JOIN first_customers USING (customer_id)
    WHERE status = 'Completed'
    GROUP BY 1, 2
)
SELECT
    region,
    report_month,
    count(DISTINCT branch_id) AS branch_count,
    sum(num_employees)::BIGINT AS employees,
    0.032 * sum(actual_deposits) AS est_revenue,
    coalesce(est_revenue / nullif(employees, 0), 0) AS revenue_per_employee,
    coalesce(sum(operating_expenses) / nullif(employees, 0), 0) AS opex_per_employee,
    coalesce(sum(est_revenue) OVER bank / nullif(sum(employees) OVER bank, 0), 0)
        AS bank_revenue_per_employee,
    avg(sla_adherence_rate) AS avg_sla,
    sum(sla_adherence_rate) >= 0.92 * count(sla_adherence_rate) AS sla_on_target,
    coalesce(any_value(rate), 0) AS digital_adoption_rate
FROM branch_performance LEFT JOIN adoption USING (region, report_month)
GROUP BY 1, 2
WINDOW bank AS (PARTITION BY report_month)
