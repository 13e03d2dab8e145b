WITH features AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_30d,
        count(*) AS tx_count_30d,
        count(DISTINCT merchant) AS unique_merchants_30d,
        CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount_30d
    FROM daily_transactions
    WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2025-03-30' AND DATE '2025-04-29'
    GROUP BY customer_id
)
SELECT
    transaction_id, customer_id, CAST(is_fraud AS INTEGER) AS is_fraud, amount, card_type, entry_type,
    avg_amount_30d, tx_count_30d, unique_merchants_30d, total_amount_30d
FROM daily_transactions
JOIN features USING (customer_id)
WHERE is_fraud IS NOT NULL AND amount IS NOT NULL AND card_type IS NOT NULL AND entry_type IS NOT NULL
    AND avg_amount_30d IS NOT NULL
