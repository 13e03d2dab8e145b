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
        other.is_fraud AS neighbor_is_fraud,
        other.amount AS neighbor_amount,
        other.merchant_category AS neighbor_category
    FROM points AS chosen
    JOIN points AS other ON chosen.under_review
)
SELECT
    transaction_id,
    CAST(row_number() OVER by_distance AS INTEGER) AS neighbor_rank,
    * EXCLUDE (transaction_id)
FROM pairs
WINDOW by_distance AS (PARTITION BY transaction_id ORDER BY neighbor_id <> transaction_id, distance, neighbor_id)
QUALIFY neighbor_rank <= 11
