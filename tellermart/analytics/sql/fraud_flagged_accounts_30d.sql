WITH in_window AS (
    SELECT *, flag_date + unnest(range(30))::INT AS report_date FROM risk_fraud_flags
),
accounts (report_date, breakdown, flag_category, flags, amount) AS (
    SELECT report_date, 'category', flag_category, count(*), sum(flagged_amount)
    FROM in_window GROUP BY report_date, flag_category, customer_id
    UNION ALL
    SELECT report_date, 'total', 'All', count(*), sum(flagged_amount)
    FROM in_window GROUP BY report_date, customer_id
),
days AS (
    SELECT
        report_date,
        breakdown,
        flag_category,
        sum(flags)::BIGINT AS flag_count,
        sum(amount) AS flagged_amount,
        count(*) AS flagged_accounts,
        count(*) FILTER (flags > 1) AS repeat_accounts
    FROM accounts
    WHERE report_date <= (SELECT max(flag_date) FROM risk_fraud_flags)
    GROUP BY 1, 2, 3
)
SELECT
    days.*, coalesce(earlier, 0) AS prior_accounts, flagged_accounts > prior_accounts AS is_rising
FROM days LEFT JOIN (
    SELECT report_date + 30 AS report_date, breakdown, flag_category, flagged_accounts AS earlier
    FROM days
) USING (report_date, breakdown, flag_category)
