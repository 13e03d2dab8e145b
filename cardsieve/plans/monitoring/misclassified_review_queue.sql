WITH latest AS (
    SELECT * FROM scored_transactions
    WHERE NOT isnan(score)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ts DESC) = 1
)
SELECT
    transaction_id,
    IF(score > 800, 'false_positive', 'false_negative') AS error_type,
    score, amount, customer_id, merchant, entry_type,
    age AS customer_age,
    city AS customer_city
FROM latest
LEFT JOIN (SELECT DISTINCT transaction_id, customer_id, merchant, entry_type FROM daily_transactions)
    USING (transaction_id)
LEFT JOIN cardholders USING (customer_id)
WHERE (score > 800 AND is_fraud = 0) OR (score <= 800 AND is_fraud = 1)
