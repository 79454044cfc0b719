WITH points AS (
    SELECT
        count(*) AS customers,
        count(DISTINCT (credit_score, annual_income, num_products, risk_tier, is_digital_customer))
            >= 4 AS enough
    FROM unrounded_customers
    WHERE credit_score IS NOT NULL AND annual_income IS NOT NULL
)
SELECT 'fraud_loss_by_category' AS report, count(*) AS row_count FROM ${fraud_loss_by_category}
UNION ALL SELECT 'delinquency_summary', count(*) FROM ${delinquency_summary}
UNION ALL SELECT 'customer_cluster_profiles', if(enough, 4, 0) FROM points
UNION ALL SELECT 'customer_cluster_assignments', if(enough, customers, 0) FROM points
UNION ALL SELECT 'deposit_forecast', count(*) FROM ${deposit_forecast}
UNION ALL SELECT 'customer_correlations', count(*) FROM ${customer_correlations}
