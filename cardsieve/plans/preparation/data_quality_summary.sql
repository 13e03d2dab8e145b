SELECT
    count(*) AS row_count,
    count(*) FILTER (WHERE amount <= 0 OR card_type IS NULL OR merchant IS NULL) AS bad_count,
    count(*) FILTER (WHERE amount <= 0) AS bad_amount_count,
    count(*) - count(card_type) AS missing_card_type_count,
    count(*) - count(merchant) AS missing_merchant_count
FROM daily_transactions
