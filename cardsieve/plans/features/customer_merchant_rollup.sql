WITH pairs AS (
    SELECT customer_id, count(*) AS payments, sum(CAST(amount AS DECIMAL(28, 2))) AS total
    FROM daily_transactions
    WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2025-03-30' AND DATE '2025-04-29'
    GROUP BY customer_id, merchant
)
SELECT
    customer_id,
    avg(payments) AS avg_tx_per_merchant_30d,
    CAST(sum(total) AS DOUBLE) AS total_amount_all_merchants_30d
FROM pairs
GROUP BY customer_id
