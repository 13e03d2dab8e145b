SELECT
    CAST(CASE WHEN amount < 0 THEN 0 WHEN amount > 1000 THEN 21 ELSE least(floor(amount / 50) + 1, 20) END AS INTEGER)
        AS bin_no,
    count(*) AS tx_count
FROM web_transactions
WHERE amount IS NOT NULL
GROUP BY bin_no
