SELECT channel, is_fraud, count(*) AS tx_count FROM web_transactions GROUP BY channel, is_fraud
