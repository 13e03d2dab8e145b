WITH conditions AS (
    SELECT *, merchant_id IN (101, 202, 303) AS listed, channel = 'online' AS online FROM web_transactions
)
SELECT
    transaction_id,
    (4 + IF(listed, 5, 0) + IF(amount > 800, 2, 0) + IF(online, 1, 0)) / 100 AS risk_basic,
    (4 + IF(listed, 5, 0) + IF(amount > 800, 2, 0) + IF(online, 1, 0)
        + IF(country = 'US', 2, 0) + IF(customer_segment = 'vip', 1, 0)) / 100 AS risk_extended,
    (5 + IF(listed, 5, 0) + IF(amount > 1000, 2, 0) + IF(online, 1, 0)) / 100 AS risk_realistic,
    (3 + IF(listed, 4, 0) + IF(amount > 1000, 2, 0)
        + IF(card_type = 'debit', 3, 0) + IF(attempts > 3, 3, 0)) / 100 AS risk_enhanced
FROM conditions
