WITH payments AS (
    SELECT * FROM card_transactions
    WHERE card_number IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL AND mcc IS NOT NULL
)
SELECT card_number, transaction_id, ts, amount, mcc, merchant_name, is_fraud
FROM payments
QUALIFY row_number() OVER (PARTITION BY card_number ORDER BY ts DESC, transaction_id DESC) = 1
