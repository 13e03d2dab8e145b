-- Compares every chosen payment with every other, which only a small table allows.
WITH points AS (
    SELECT * FROM case_transactions WHERE feature1 IS NOT NULL AND feature2 IS NOT NULL AND feature3 IS NOT NULL
),
pairs AS (
    SELECT
        chosen.transaction_id,
        other.transaction_id AS neighbor_id,
        sqrt(
            (chosen.feature1 - other.feature1) * (chosen.feature1 - other.feature1)
            + (chosen.feature2 - other.feature2) * (chosen.feature2 - other.feature2)
            + (chosen.feature3 - other.feature3) * (chosen.feature3 - other.feature3)
        ) AS distance,
        other.is_fraud AS neighbor_is_fraud
    FROM points AS chosen
    JOIN points AS other ON chosen.under_review
),
closest AS (
    SELECT * FROM pairs
    WHERE neighbor_id <> transaction_id
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY distance, neighbor_id) <= 10
),
alike AS (
    SELECT
        transaction_id,
        list(neighbor_id ORDER BY distance, neighbor_id) AS ids,
        count(*) FILTER (WHERE neighbor_is_fraud = 1) AS frauds
    FROM closest
    GROUP BY transaction_id
),
recent AS (
    SELECT customer_id, list(transaction_id ORDER BY transaction_id DESC)[1:10] AS ids
    FROM case_transactions
    GROUP BY customer_id
)
SELECT
    transaction_id, customer_id, amount, first_name, last_name, age, postcode, num_products, customer_since,
    coalesce(recent.ids, []) AS recent_ids,
    coalesce(alike.ids, []) AS similar_ids,
    coalesce(alike.frauds, 0) AS similar_fraud_count
FROM case_transactions
LEFT JOIN cardholders USING (customer_id)
LEFT JOIN recent USING (customer_id)
LEFT JOIN alike USING (transaction_id)
WHERE under_review
