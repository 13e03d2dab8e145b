"""Rank logged hyperparameter search trials. Failed trials are excluded; ties go to the earlier trial."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, desc, lit, map_filter

from cardsieve.functions.numbers import nan_to_null
from cardsieve.operators.monitoring import filter_scored
from cardsieve.operators.ordering import running_totals, top_n_per_key


def best_trials(
    trials: DataFrame, count: int = 10, metric: str = "val_auc"
) -> DataFrame:
    """Return the top ``count`` trials per search, with their ``trial_rank``."""
    return top_n_per_key(
        filter_scored(trials, metric),
        "search_id",
        [desc(metric), "trial_id"],
        count,
        "trial_rank",
    )


def rank_trials(trials: DataFrame, metric: str = "val_auc") -> DataFrame:
    """Assign each completed trial a ``trial_rank`` within its search. Scales to searches of any size."""
    detail_columns = [
        name for name in trials.columns if name not in ("search_id", "trial_id")
    ]
    completed = filter_scored(trials, metric).withColumn("_falling", -col(metric))
    ranked = running_totals(
        completed,
        ["_falling", "trial_id", *detail_columns],
        {"trials": lit(1)},
        by="search_id",
    )
    return ranked.select(
        "search_id",
        F.expr("trials_before + 1 AS trial_rank"),
        "trial_id",
        *detail_columns
    )


def trials_to_runs(
    trials: DataFrame, params: Sequence[str], metric: str = "val_auc"
) -> DataFrame:
    """Build run log rows: a child run per trial, including failures, and a parent per search from its best trial."""
    param_map = create_map(
        *[expr for name in params for expr in (lit(name), col(name).cast("string"))]
    )
    trial_runs = trials.withColumn(metric, nan_to_null(metric)).select(
        "*",
        F.expr("'search-' || search_id AS search"),
        map_filter(param_map, lambda _, value: value.isNotNull()).alias("params"),
        create_map(lit(metric), metric).alias("metrics"),
    )
    run_columns = ["started_at AS recorded_at", "params", "metrics"]
    best_runs = top_n_per_key(
        trial_runs, "search_id", [desc(metric), "trial_id"], 1, "trial_rank"
    )
    child_runs = trial_runs.selectExpr(
        "'trial-' || trial_id AS run_id",
        "search AS parent_id",
        "'trial' AS name",
        *run_columns
    )
    return child_runs.union(
        best_runs.selectExpr("search", "NULL", "'search'", *run_columns)
    )
