"""Additive feature contributions (Shapley values) for any scorer.

The value of a feature coalition is the mean score of the background rows with those features replaced by the
payment's. Each payment is exploded into these synthetic rows, which are scored and aggregated by weighted sum.
The explode, scoring and partial aggregation run in one stage, so synthetic rows are never shuffled.
"""

import json
import random
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType

from cardsieve.cluster import get_shuffle_partitions
from cardsieve.functions.columns import as_expression
from cardsieve.functions.draws import DEFAULT_SEED

# A scorer adds a ``score`` column to a DataFrame of features.
Scorer = Callable[[DataFrame], DataFrame]
Background = Sequence[Sequence[float | str]]

# Exact Shapley values require scoring all 2**n coalitions.
MAX_EXACT_FEATURES = 14
MAX_FEATURES = 62
ZERO_TOLERANCE = 1e-9


def formula_scorer(formula: Column | str) -> Scorer:
    """Build a scorer from a Column or SQL expression over the features."""
    return lambda df: df.withColumn("score", as_expression(formula))


def mean_background(df: DataFrame, features: Sequence[str]) -> Background:
    """Return a single background row of feature means, ignoring rows with any missing feature."""
    means = (
        df.dropna(subset=list(features)).agg(*[avg(name) for name in features]).first()
    )
    return [[mean or 0.0 for mean in means]]


def _coalition_weights(
    num_features: int, orderings: int | None, seed: int
) -> dict[int, list[float]]:
    """Map each coalition's bitmask to the weight of its value in each feature's contribution."""
    weights: dict[int, list[float]] = defaultdict(lambda: [0.0] * num_features)

    def add_marginal_weight(feature: int, coalition: int, weight: float) -> None:
        weights[coalition | 1 << feature][feature] += weight
        weights[coalition][feature] -= weight

    if orderings is None:
        for coalition in range(1 << num_features):
            for feature in range(num_features):
                if not coalition >> feature & 1:
                    add_marginal_weight(
                        feature,
                        coalition,
                        1
                        / (
                            num_features * comb(num_features - 1, coalition.bit_count())
                        ),
                    )
    else:
        rng = random.Random(seed)
        for _ in range(orderings):
            coalition = 0
            for feature in rng.sample(range(num_features), num_features):
                add_marginal_weight(feature, coalition, 1 / orderings)
                coalition |= 1 << feature
    return weights


def _explode_literal_rows(
    rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> Column:
    """Explode each input row once per literal row, adding the columns defined by ``column_types``."""
    rows_json = json.dumps(
        [dict(zip(column_types, row)) for row in rows], default=float
    )
    fields = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return inline(from_json(lit(rows_json), f"array<struct<{fields}>>"))


def contributions(
    df: DataFrame,
    features: Sequence[str],
    scorer: Scorer,
    background: Background,
    key: str = "transaction_id",
    orderings: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute Shapley values per payment and feature, skipping payments with missing features. Keys must be unique.

    A payment's contributions sum to its ``score`` minus ``base_value`` (the mean background score) and are ranked
    by magnitude. They are exact by default; set ``orderings`` to estimate them from that many random feature
    permutations (Strumbelj and Kononenko, 2014). ``feature_value`` is a string if any feature is a string.
    """
    if orderings is None and len(features) > MAX_EXACT_FEATURES:
        raise ValueError(
            f"exact values for {len(features)} features cost too much: pass orderings for an estimate"
        )
    if orderings is not None and orderings < 1:
        raise ValueError("an estimate needs at least one ordering")
    if not 0 < len(features) <= MAX_FEATURES or not background:
        raise ValueError(
            f"explanations need 1 to {MAX_FEATURES} features and a background row"
        )
    indices = range(len(features))
    dtypes = [
        "string" if isinstance(df.schema[name].dataType, StringType) else "double"
        for name in features
    ]
    coalitions = [
        (mask, *weights)
        for mask, weights in _coalition_weights(len(indices), orderings, seed).items()
    ]
    features_df = df.dropna(subset=list(features)).select(
        key, *[col(features[i]).cast(dtypes[i]).alias(f"_own{i}") for i in indices]
    )
    # Repartition before exploding: the input is small, but the exploded output is large.
    synthetic_df = (
        features_df.repartition(get_shuffle_partitions(df.sparkSession), key)
        .select(
            "*",
            _explode_literal_rows(
                coalitions,
                {"_set": "bigint"} | {f"_weight{i}": "double" for i in indices},
            ),
        )
        .select(
            "*",
            _explode_literal_rows(
                background, {f"_other{i}": dtypes[i] for i in indices}
            ),
        )
        .selectExpr(
            "*",
            *[
                f"IF(getbit(_set, {i}) = 1, _own{i}, _other{i}) AS `{features[i]}`"
                for i in indices
            ],
        )
    )
    aggregated_df = (
        scorer(synthetic_df)
        .groupBy(*features_df.columns)
        .agg(
            expr(
                f"double(max(score) FILTER (WHERE _set = {(1 << len(indices)) - 1}L)) AS score"
            ),
            expr("double(avg(score) FILTER (WHERE _set = 0)) AS base_value"),
            *[
                expr(f"sum(score * _weight{i}) / {len(background)} AS _sum{i}")
                for i in indices
            ],
        )
        .selectExpr(
            "*",
            *[
                f"IF(abs(_sum{i}) < {ZERO_TOLERANCE}, 0D, _sum{i}) AS _part{i}"
                for i in indices
            ],
        )
    )
    structs = [
        struct(
            expr(f"0 - abs(_part{i}) AS falling"),
            lit(name).alias("feature"),
            col(f"_own{i}")
            .cast("string" if "string" in dtypes else "double")
            .alias("feature_value"),
            col(f"_part{i}").alias("contribution"),
        )
        for i, name in enumerate(features)
    ]
    return aggregated_df.select(
        "*", posexplode(sort_array(array(*structs))).alias("place", "part")
    ).selectExpr(
        key,
        "part.feature",
        "part.feature_value",
        "part.contribution",
        "place + 1 AS contribution_rank",
        "score",
        "base_value",
    )
