SELECT
    transaction_id,
    is_fraud,
    amount,
    CAST([
        dense_rank() OVER (ORDER BY channel) - 1,
        dense_rank() OVER (ORDER BY country) - 1,
        dense_rank() OVER (ORDER BY card_type) - 1,
        dense_rank() OVER (ORDER BY customer_segment) - 1,
        dense_rank() OVER (ORDER BY merchant_category) - 1,
        attempts,
        items_in_cart,
        login_duration
    ] AS DOUBLE[]) AS features
FROM web_transactions
WHERE channel IS NOT NULL AND country IS NOT NULL AND card_type IS NOT NULL AND customer_segment IS NOT NULL
    AND merchant_category IS NOT NULL AND attempts IS NOT NULL AND items_in_cart IS NOT NULL
    AND login_duration IS NOT NULL AND amount IS NOT NULL AND is_fraud IS NOT NULL
