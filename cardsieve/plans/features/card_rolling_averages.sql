WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT
    transaction_id, card_number, ts, amount,
    avg(amount) OVER (card RANGE BETWEEN 7 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_7d,
    avg(amount) OVER (card RANGE BETWEEN 30 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_30d,
    avg(amount) OVER (card RANGE BETWEEN 60 * 86400000000 PRECEDING AND CURRENT ROW) AS avg_amount_60d
FROM payments
WINDOW card AS (PARTITION BY card_number ORDER BY epoch_us(ts))
