WITH chosen AS (
    SELECT branch_id, branch_type, region AS own_region
    FROM branches
    WHERE region IN ('South', 'Southeast')
),
figures AS (FROM branch_performance JOIN chosen USING (branch_id)),
digital AS (
    SELECT coalesce(avg(if(channel IN ('Mobile App', 'Online Banking'), 1, 0)), 0)
    FROM first_transactions JOIN chosen USING (branch_id)
    WHERE status = 'Completed'
),
tiles (tile, label, numbers) AS (
    SELECT 'cards', 'all', MAP {
        'new_accounts': coalesce(sum(new_accounts_opened), 0),
        'loan_originations': coalesce(sum(loan_originations), 0),
        'csat': avg(csat_score),
        'sla': avg(sla_adherence_rate),
        'digital_adoption': (FROM digital)
    } FROM figures
    UNION ALL
    SELECT 'ranking', branch_id, MAP {
        'attainment': coalesce(sum(actual_deposits) / nullif(sum(deposit_target), 0), 0),
        'csat': avg(csat_score),
        'sla': avg(sla_adherence_rate),
        'revenue_per_employee':
            coalesce(0.032 * sum(actual_deposits) / nullif(sum(num_employees), 0), 0)
    } FROM figures GROUP BY branch_id
    UNION ALL
    SELECT 'new_accounts', report_month, MAP {own_region: sum(new_accounts_opened)}
    FROM figures GROUP BY report_month, own_region
    UNION ALL
    SELECT 'cost', branch_type, MAP {
        'opex': sum(operating_expenses)::DOUBLE, 'revenue': 0.032 * sum(actual_deposits)
    } FROM figures GROUP BY branch_type
)
SELECT tile, label, unnest(map_keys(numbers)) AS series, unnest(map_values(numbers)) AS value
FROM tiles
