SELECT kpi, DATE '2026-03-31' AS as_of, row_count
FROM (
    SELECT 'kpi_ldr_monthly' AS kpi, count(*) AS row_count FROM ${kpi_ldr_monthly}
    UNION ALL SELECT 'kpi_revenue_by_product', count(*) FROM ${kpi_revenue_by_product}
    UNION ALL SELECT 'kpi_cost_to_income_region', count(*) FROM ${kpi_cost_to_income_region}
    UNION ALL SELECT 'kpi_delinquency_product_region', count(*)
        FROM ${kpi_delinquency_product_region}
    UNION ALL SELECT 'kpi_npl_ratio', count(*) FROM ${kpi_npl_ratio}
    UNION ALL SELECT 'kpi_fraud_trend_12m', count(*) FROM ${kpi_fraud_trend_12m}
    UNION ALL SELECT 'kpi_high_risk_concentration', count(*) FROM ${kpi_high_risk_concentration}
    UNION ALL SELECT 'kpi_branch_attainment_6m', count(*) FROM ${kpi_branch_attainment_6m}
    UNION ALL SELECT 'kpi_digital_split_monthly', count(*) FROM ${kpi_digital_split_monthly}
    UNION ALL SELECT 'kpi_segment_summary', count(*) FROM ${kpi_segment_summary}
    UNION ALL SELECT 'kpi_high_util_cards', count(*) FROM ${kpi_high_util_cards}
    UNION ALL SELECT 'kpi_rolling_3m_volume', count(*) FROM ${kpi_rolling_3m_volume}
    UNION ALL SELECT 'kpi_fraud_ytd', count(*) FROM ${kpi_fraud_ytd}
    UNION ALL SELECT 'kpi_branch_quartiles', count(*) FROM ${kpi_branch_quartiles}
    UNION ALL SELECT 'kpi_state_heatmap', count(*) FROM ${kpi_state_heatmap}
)
