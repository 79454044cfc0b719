WITH early AS (
    SELECT customer_id, transaction_id, transaction_date
    FROM first_transactions JOIN first_customers USING (customer_id)
    WHERE transaction_date - account_open_date BETWEEN 0 AND 90
),
spiking AS (
    SELECT DISTINCT customer_id
    FROM early opener JOIN early follower USING (customer_id)
    WHERE follower.transaction_date - opener.transaction_date BETWEEN 0 AND 2
    GROUP BY customer_id, opener.transaction_id
    HAVING count(*) >= 5
),
losses AS (
    SELECT customer_id, coalesce(sum(loss_amount), 0) AS loss
    FROM spiking LEFT JOIN risk_fraud_flags USING (customer_id)
    GROUP BY customer_id
)
SELECT
    window_start,
    count(*) AS accounts,
    count(loss) AS spiking_accounts,
    spiking_accounts / accounts AS spiking_share,
    coalesce(sum(loss), 0) AS spiking_fraud_loss
FROM (SELECT DISTINCT account_open_date AS window_start FROM first_customers)
JOIN first_customers ON account_open_date BETWEEN window_start AND window_start + 13
LEFT JOIN losses USING (customer_id)
GROUP BY window_start
