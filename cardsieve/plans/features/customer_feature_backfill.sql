WITH dates AS (
    SELECT DATE '2025-02-04' + CAST(7 * weeks AS INTEGER) AS as_of FROM range(13) AS numbers (weeks)
)
SELECT
    as_of,
    customer_id,
    avg(amount) AS avg_amount_30d,
    count(*) AS tx_count_30d,
    count(DISTINCT merchant) AS unique_merchants_30d,
    CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount_30d
FROM daily_transactions
JOIN dates ON transaction_date BETWEEN as_of - 30 AND as_of
WHERE customer_id IS NOT NULL
GROUP BY as_of, customer_id
