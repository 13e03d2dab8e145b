WITH features AS (
    SELECT
        customer_id,
        as_of,
        avg(amount) AS avg_amount_30d,
        count(*) AS tx_count_30d,
        count(DISTINCT merchant) AS unique_merchants_30d,
        CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount_30d
    FROM daily_transactions
    JOIN (VALUES (DATE '2025-03-15'), (DATE '2025-04-29')) AS dates (as_of)
        ON transaction_date BETWEEN as_of - 30 AND as_of
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, as_of
)
SELECT
    customer_id,
    as_of,
    CASE
        WHEN count(*) OVER (PARTITION BY customer_id) = 2 THEN 'updated'
        WHEN as_of = DATE '2025-04-29' THEN 'inserted'
        ELSE 'kept'
    END AS outcome,
    * EXCLUDE (customer_id, as_of)
FROM features
QUALIFY as_of = max(as_of) OVER (PARTITION BY customer_id)
