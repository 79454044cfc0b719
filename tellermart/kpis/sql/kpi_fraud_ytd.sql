WITH months AS (
    SELECT
        strftime(flag_date, '%Y-%m') AS flag_month,
        year(flag_date)::INT AS flag_year,
        count(*) AS flag_count,
        count(*) FILTER (investigation_status = 'Confirmed Fraud') AS confirmed_count,
        sum(loss_amount) AS monthly_loss
    FROM risk_fraud_flags
    GROUP BY ALL
)
SELECT
    this.*,
    sum(other.monthly_loss) FILTER (other.flag_month <= this.flag_month) AS ytd_cumulative_loss,
    (1 + count(*) FILTER (other.monthly_loss > this.monthly_loss))::INT AS loss_rank_in_year
FROM months this JOIN months other USING (flag_year)
GROUP BY ALL
