WITH trials AS (
    SELECT
        trial_id,
        'search-' || search_id AS parent_id,
        started_at AS recorded_at,
        CAST(list_count([learning_rate, num_leaves, max_depth, min_child_weight, subsample, colsample_bytree])
            AS INTEGER) AS param_count,
        learning_rate,
        IF(isnan(val_auc), NULL, val_auc) AS val_auc
    FROM tuning_trials
)
SELECT 'trial-' || trial_id AS run_id, * EXCLUDE (trial_id) FROM trials
UNION ALL
SELECT parent_id, NULL, * EXCLUDE (trial_id, parent_id)
FROM trials
QUALIFY row_number() OVER (PARTITION BY parent_id ORDER BY val_auc DESC NULLS LAST, trial_id) = 1
