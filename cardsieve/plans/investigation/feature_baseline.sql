WITH recent AS (
    SELECT * FROM case_transactions
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY transaction_id DESC) <= 20
),
baselines AS (
    SELECT
        customer_id,
        count(*) AS payments,
        [avg(feature1), avg(feature2), avg(feature3), avg(feature4), avg(feature5)] AS means
    FROM recent
    GROUP BY customer_id
)
SELECT
    transaction_id,
    unnest(['feature1', 'feature2', 'feature3', 'feature4', 'feature5']) AS feature,
    unnest([feature1, feature2, feature3, feature4, feature5]) AS current_value,
    unnest(means) AS baseline_mean,
    coalesce(payments, 0) AS baseline_rows
FROM case_transactions
LEFT JOIN baselines USING (customer_id)
WHERE under_review
