SELECT is_fraud, count(*) AS tx_count
FROM daily_transactions
WHERE transaction_date <= DATE '2025-01-31'
GROUP BY is_fraud
