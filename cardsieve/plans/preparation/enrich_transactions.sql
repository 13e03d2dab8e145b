SELECT
    payment.transaction_id,
    payment.customer_id,
    payment.amount,
    payment.mcc,
    cards.card_type AS issued_card_type,
    holder.first_name AS customer_first_name,
    holder.last_name AS customer_last_name,
    holder.age AS customer_age,
    holder.city,
    holder.home.lat AS home_lat,
    holder.home.lon AS home_lon,
    cities.lat AS city_lat,
    cities.lon AS city_lon,
    coalesce(category.merchant_category, 'Unknown') AS merchant_category
FROM daily_transactions AS payment
LEFT JOIN cards ON cards.card_id = payment.card_id
LEFT JOIN cardholders AS holder ON holder.customer_id = payment.customer_id
LEFT JOIN cities ON cities.city = holder.city
LEFT JOIN merchant_categories AS category ON category.mcc = payment.mcc
