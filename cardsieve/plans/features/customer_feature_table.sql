WITH payments AS (
    SELECT *, DATE '2025-04-29' - transaction_date AS days_ago
    FROM daily_transactions
    WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2025-04-29'
),
last_7 AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_7d,
        count(*) AS tx_count_7d
    FROM payments WHERE days_ago <= 7 GROUP BY customer_id
),
last_14 AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_14d,
        count(*) AS tx_count_14d
    FROM payments WHERE days_ago <= 14 GROUP BY customer_id
),
last_30 AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_30d,
        count(*) AS tx_count_30d
    FROM payments WHERE days_ago <= 30 GROUP BY customer_id
),
last_60 AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_60d,
        count(*) AS tx_count_60d,
        count(DISTINCT merchant) AS unique_merchants_60d,
        CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount_60d
    FROM payments WHERE days_ago <= 60 GROUP BY customer_id
),
last_90 AS (
    SELECT
        customer_id,
        avg(amount) AS avg_amount_90d,
        count(*) AS tx_count_90d,
        count(DISTINCT merchant) AS unique_merchants_90d,
        CAST(sum(CAST(amount AS DECIMAL(28, 2))) AS DOUBLE) AS total_amount_90d
    FROM payments WHERE days_ago <= 90 GROUP BY customer_id
),
pairs AS (
    SELECT customer_id, count(*) AS payments, sum(CAST(amount AS DECIMAL(28, 2))) AS total
    FROM payments WHERE days_ago <= 30 GROUP BY customer_id, merchant
),
merchants AS (
    SELECT
        customer_id,
        avg(payments) AS avg_tx_per_merchant_30d,
        CAST(sum(total) AS DOUBLE) AS total_amount_all_merchants_30d
    FROM pairs GROUP BY customer_id
)
SELECT *
FROM last_7
FULL JOIN last_14 USING (customer_id)
FULL JOIN last_30 USING (customer_id)
FULL JOIN last_60 USING (customer_id)
FULL JOIN last_90 USING (customer_id)
FULL JOIN merchants USING (customer_id)
