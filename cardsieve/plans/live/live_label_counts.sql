SELECT is_fraud, count(*) AS tx_count FROM web_transactions GROUP BY is_fraud
