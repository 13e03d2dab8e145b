SELECT
    transaction_date,
    count(*) AS row_count,
    count(DISTINCT transaction_id) AS distinct_ids,
    CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount
FROM daily_transactions
GROUP BY transaction_date
