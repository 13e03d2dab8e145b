SELECT transaction_id, ts, score, amount FROM scored_transactions WHERE is_fraud = 1 AND score < 500
