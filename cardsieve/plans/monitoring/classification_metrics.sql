SELECT
    count(*) FILTER (WHERE score > 500 AND is_fraud = 1) AS true_positives,
    count(*) FILTER (WHERE score > 500 AND is_fraud = 0) AS false_positives,
    count(*) FILTER (WHERE score <= 500 AND is_fraud = 0) AS true_negatives,
    count(*) FILTER (WHERE score <= 500 AND is_fraud = 1) AS false_negatives,
    coalesce(avg(IF(score > 500, is_fraud, 1 - is_fraud)), 0) AS accuracy,
    coalesce(avg(is_fraud) FILTER (WHERE score > 500), 0) AS precision_rate,
    coalesce(avg(IF(score > 500, 1, 0)) FILTER (WHERE is_fraud = 1), 0) AS recall_rate
FROM scored_transactions
WHERE is_fraud IS NOT NULL AND NOT isnan(score)
