SELECT
    search_id,
    CAST(row_number() OVER (PARTITION BY search_id ORDER BY val_auc DESC, trial_id) AS INTEGER) AS trial_rank,
    trial_id, val_auc, learning_rate, num_leaves, max_depth, min_child_weight, subsample, colsample_bytree
FROM tuning_trials
WHERE NOT isnan(val_auc)
QUALIFY trial_rank <= 10
