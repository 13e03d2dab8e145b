SELECT
    channel,
    is_fraud,
    count(*) AS tx_count,
    CAST(sum(count(*)) OVER (PARTITION BY is_fraud) AS BIGINT) AS label_total
FROM web_transactions
GROUP BY channel, is_fraud
