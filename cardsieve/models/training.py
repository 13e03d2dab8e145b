"""Distributed training of random forests and gradient-boosted trees on the full dataset."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, islice, tee
from math import ceil, sqrt

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cardsieve.cluster import checkpoint, materialize, run_concurrently
from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.models.boosting import Boosting, boost
from cardsieve.models.curves import LearningCurve, auc_by_step, apply_early_stopping
from cardsieve.models.model import (
    MAX_BINS,
    OUTPUT_COLUMN,
    FEATURES_COLUMN,
    FraudModel,
    Inputs,
)
from cardsieve.models.trees import Tree, to_mllib_model

# Tree training scans the data once per level, so tasks must be large enough to amortize scheduling overhead.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 2_000_000

# Copies of a row are distributed across partitions in batches of at most this size.
LOT_ROWS = 1000

# Each fit caches about nine bytes per row. A fit that runs separately also holds its own copy of the binned rows.
MAX_SHARED_FITS = 32
MAX_SEPARATE_FITS = 8


@dataclass(frozen=True)
class Forest:
    trees: int = 50
    max_depth: int = 5
    seed: int = DEFAULT_SEED


# Default parameters, with early stopping after ten rounds without an improvement in holdout AUC.
EARLY_STOPPING_PARAMS = Boosting(patience=10)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature rows with a ``weight`` column, checkpointed for reuse across fits.

    Duplicate rows are collapsed into one weighted row, unless a random forest will subsample them. Card and customer
    features repeat across payments, so the result is often much smaller than the source table.
    """

    inputs: Inputs
    rows: DataFrame
    train_weight: int
    test_weight: int
    row_count: int

    @property
    def total_weight(self) -> int:
        return self.train_weight + self.test_weight

    @property
    def holdout(self) -> DataFrame:
        """The holdout rows, ready for scoring."""
        return self.rows.filter("held_out").drop(FEATURES_COLUMN)


def _num_partitions(count: int) -> int:
    """Derive the partition count from the row count, never the cluster size, because MLlib samples per partition."""
    return max(ceil(count / MAX_TASK_ROWS), round(sqrt(count / MIN_TASK_ROWS)))


def prepare_training_rows(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with a missing label or feature, and cast the label to 0 or 1."""
    return rows.dropna(subset=[*features, "is_fraud"]).withColumn(
        "is_fraud", col("is_fraud").cast("int")
    )


def training_set(
    rows: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    defaults: Mapping[str, float] | None = None,
    for_subsampling: bool = False,
) -> TrainingSet:
    """Build a training set from the rows that have a label and all features.

    If there is a ``split`` column, its 'test' rows are held out; an optional ``weight`` column gives frequency
    weights. ``defaults`` maps features to the values used to impute them, in both training and scoring.

    Bootstrap sampling would include or exclude a weighted row as a whole, so ``for_subsampling`` keeps one row per
    training payment. Boosting does not need this because it samples a payment count from each row's weight.
    """
    held_out = col("split") == "test" if "split" in rows.columns else lit(False)
    keys = [*features, "is_fraud", "held_out"]
    copies_expr = "IF(held_out, 1, weight)" if for_subsampling else "1"
    weighted_df = materialize(
        prepare_training_rows(
            rows.fillna(dict(defaults)) if defaults else rows, features
        )
        .withColumn("held_out", held_out)
        .groupBy(*keys)
        .agg(F.sum("weight" if "weight" in rows.columns else lit(1)).alias("weight"))
    )
    row_count, train_weight, test_weight, frauds = weighted_df.selectExpr(
        f"sum({copies_expr})",
        "sum(IF(held_out, 0, weight))",
        "sum(IF(held_out, weight, 0))",
        "sum(IF(held_out, 0, weight * is_fraud))",
    ).first()
    if not train_weight:
        raise ValueError("there are no labelled rows with all features to train on")
    inputs = Inputs.fit(
        weighted_df.filter("NOT held_out"),
        features,
        categorical,
        defaults or {},
        frauds / train_weight,
    )
    # Deterministic partitioning and sorting make the fit independent of the input's physical layout.
    partitioned_df = (
        weighted_df.selectExpr(
            "*", f"explode(sequence(0, {copies_expr} - 1, {LOT_ROWS})) AS lot"
        )
        .repartition(_num_partitions(row_count), *keys, "lot")
        .sortWithinPartitions(*keys, "lot")
        .selectExpr(
            "*", f"explode(sequence(1, least({copies_expr} - lot, {LOT_ROWS})))"
        )
        .select(*keys, expr(f"weight DIV {copies_expr} AS weight"))
    )
    return TrainingSet(
        inputs,
        checkpoint(inputs.assemble(partitioned_df)),
        train_weight,
        test_weight,
        row_count,
    )


def _build_model(data: TrainingSet, trees: Sequence[Tree]) -> FraudModel:
    mllib_model = to_mllib_model(
        data.rows.sparkSession, trees, len(data.inputs.features)
    )
    return FraudModel.boosted(data.inputs, mllib_model, [tree.step for tree in trees])


def _fit_all_rounds(data: TrainingSet, params: Boosting) -> FraudModel:
    return _build_model(
        data, [round_trees[0] for round_trees in boost(data.rows, [params])]
    )


def fit_with_curve(
    data: TrainingSet, params: Boosting = EARLY_STOPPING_PARAMS
) -> LearningCurve:
    """Fit boosted trees, tracking holdout AUC per round, and keep the model from the best round."""
    with closing(boost(data.rows, [params])) as rounds:
        eval_trees, model_trees = tee(round_trees[0] for round_trees in rounds)
        aucs = auc_by_step(
            data.inputs, (tree.step for tree in eval_trees), data.holdout
        )
        best_round, auc_history = apply_early_stopping(
            aucs, params.patience or params.rounds
        )
        last_model = _build_model(data, list(islice(model_trees, len(auc_history))))
    return LearningCurve(
        auc_history,
        best_round,
        last_model.first_trees(data.rows.sparkSession, best_round),
        last_model,
    )


def fit_boosted(data: TrainingSet, params: Boosting = Boosting()) -> FraudModel:
    """Fit boosted trees on the training split, with early stopping if ``params`` enables it and a holdout exists."""
    return (
        fit_with_curve(data, params).model
        if params.patience and data.test_weight
        else _fit_all_rounds(data, params)
    )


def fit_boosted_models(
    data: TrainingSet, settings: Sequence[Boosting]
) -> list[FraudModel]:
    """Fit one model per parameter set, as ``fit_boosted`` would. Fits without early stopping share data scans."""
    shared_fits = {
        params: [] for params in settings if not (params.patience and data.test_weight)
    }
    for seed in {params.seed for params in shared_fits}:
        for batch in batched(
            (params for params in shared_fits if params.seed == seed), MAX_SHARED_FITS
        ):
            for round_trees in boost(data.rows, batch):
                for index, tree in round_trees.items():
                    shared_fits[batch[index]].append(tree)

    def build_or_fit_model(params: Boosting) -> FraudModel:
        return (
            _build_model(data, shared_fits[params])
            if params in shared_fits
            else fit_boosted(data, params)
        )

    return run_concurrently(
        data.rows.sparkSession, build_or_fit_model, settings, MAX_SEPARATE_FITS
    )


def fit_forest(
    rows: DataFrame,
    features: Sequence[str],
    params: Forest = Forest(),
    categorical: Sequence[str] = (),
) -> FraudModel:
    """Fit a random forest that predicts the mean fraud rate of the leaves a row reaches.

    The forest is trained as a regressor on the 0/1 label, which selects the same splits as Gini impurity. MLlib's
    classifier would merge leaves whose majority class is genuine, making it unable to rank rows when fraud is rare.
    """
    data = training_set(
        rows.select(*features, "is_fraud"), features, categorical, for_subsampling=True
    )
    estimator = RandomForestRegressor(
        featuresCol=FEATURES_COLUMN,
        labelCol="is_fraud",
        weightCol="weight",
        predictionCol=OUTPUT_COLUMN,
        numTrees=params.trees,
        maxDepth=params.max_depth,
        maxBins=MAX_BINS,
        featureSubsetStrategy="sqrt",
        seed=params.seed,
    )
    return FraudModel(data.inputs, estimator.fit(data.rows))
