WITH spending AS (
    SELECT customer_id, count(*) AS tx_count_7d, avg(amount) AS avg_amount_7d
    FROM daily_transactions
    WHERE customer_id IS NOT NULL AND transaction_date BETWEEN DATE '2025-04-22' AND DATE '2025-04-29'
    GROUP BY customer_id
),
held AS (
    SELECT customer_id, count(*) AS card_count FROM cards GROUP BY customer_id
),
cases AS (
    SELECT customer_id, count(*) AS case_count, avg(feature1) AS avg_feature1
    FROM case_transactions
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT * FROM spending FULL JOIN held USING (customer_id) FULL JOIN cases USING (customer_id)
