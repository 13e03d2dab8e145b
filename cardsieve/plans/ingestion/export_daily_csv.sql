SELECT * FROM daily_transactions
