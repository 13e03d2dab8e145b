SELECT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM scored_transactions
