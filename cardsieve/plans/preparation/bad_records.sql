SELECT
    transaction_id,
    amount,
    card_type,
    merchant,
    coalesce(amount <= 0, false) AS bad_amount,
    card_type IS NULL AS missing_card_type,
    merchant IS NULL AS missing_merchant
FROM daily_transactions
WHERE amount <= 0 OR card_type IS NULL OR merchant IS NULL
