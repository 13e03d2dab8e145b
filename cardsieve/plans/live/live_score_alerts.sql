WITH alerts AS (
    SELECT DISTINCT transaction_id, ts, score, amount FROM scored_transactions WHERE score > 800 AND NOT isnan(score)
),
spending AS (
    SELECT customer_id, count(*) AS tx_count_30d, avg(amount) AS avg_amount_30d
    FROM daily_transactions
    WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2025-03-30' AND DATE '2025-04-29'
    GROUP BY customer_id
)
SELECT *
FROM alerts
LEFT JOIN (SELECT DISTINCT transaction_id, customer_id FROM daily_transactions) USING (transaction_id)
LEFT JOIN spending USING (customer_id)
