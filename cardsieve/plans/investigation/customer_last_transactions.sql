SELECT
    customer_id,
    CAST(row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) AS INTEGER) AS recency,
    transaction_id,
    amount,
    merchant_category,
    transaction_id || ' - £' || CAST(amount AS DECIMAL(28, 2)) || ' - ' || merchant_category AS display_line
FROM case_transactions
WHERE customer_id IS NOT NULL
QUALIFY recency <= 10
