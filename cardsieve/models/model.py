"""A trained fraud model: feature preprocessing and a tree ensemble."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    when,
)

from cardsieve.cluster import materialize
from cardsieve.functions.columns import Names, all_of, as_names
from cardsieve.functions.numbers import nan_to_null
from cardsieve.models import blocks
from cardsieve.models.trees import BoostingStep, read_steps
from cardsieve.operators.encoding import infer_feature_kinds, smoothed_fraud_rates
from cardsieve.operators.joins import lookup_join

FEATURES_COLUMN = "_features"
OUTPUT_COLUMN = "_output"

# Maximum number of quantile bins per feature when searching for splits.
MAX_BINS = 255

# Multiplier that converts a probability to the score scale used by monitors.
SCORE_SCALE = 1000


def prediction(probability_col: str = "probability") -> Column:
    """Return 1 where the fraud probability exceeds 0.5, otherwise 0."""
    return (col(probability_col) > 0.5).cast("int")


@dataclass(frozen=True)
class Inputs:
    """A model's ordered feature columns and their preprocessing.

    ``categorical`` features are target-encoded with each category's fraud rate in the training data. ``rates`` holds
    a rate for every category regardless of cardinality, and unseen categories fall back to ``overall_rate``.
    ``defaults`` holds the imputation values for nullable numeric features. All of this is saved with the model, so
    every scorer applies the same preprocessing.
    """

    features: list[str]
    categorical: list[str]
    defaults: dict[str, float]
    overall_rate: float
    rates: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        categorical: Sequence[str],
        defaults: Mapping[str, float],
        overall_rate: float,
    ) -> "Inputs":
        """Fit the target encoding on the training data ``df``, which must have ``is_fraud`` and ``weight`` columns."""
        cat_cols = [
            name
            for name, kind in infer_feature_kinds(df, features, categorical).items()
            if kind == "categorical"
        ]
        rates = (
            materialize(smoothed_fraud_rates(df, cat_cols, overall_rate))
            if cat_cols
            else None
        )
        return cls(list(features), cat_cols, dict(defaults), overall_rate, rates)

    def require_columns(self, df: DataFrame) -> None:
        """Raise ``ValueError`` if a feature column is missing, or holds text where the model expects numbers."""
        missing = [name for name in self.features if name not in df.columns]
        if missing:
            raise ValueError(
                f"the input lacks the feature columns {', '.join(missing)}"
            )
        kinds = infer_feature_kinds(df, self.features)
        non_numeric = [
            name
            for name, kind in kinds.items()
            if kind == "categorical" and name not in self.categorical
        ]
        if non_numeric:
            raise ValueError(
                f"the feature columns {', '.join(non_numeric)} must be numeric"
            )

    def complete(self) -> Column:
        """Return a condition that is true where every feature without a default has a value."""
        return all_of(
            isnotnull(
                name
                if name in self.categorical
                else nan_to_null(col(name).cast("double"))
            )
            for name in self.features
            if name not in self.defaults
        )

    def _as_numbers(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Impute and encode the features, returning the DataFrame and the names of its numeric feature columns."""
        self.require_columns(df)
        aliases = {
            name: f"_input_{name}" for name in (*self.categorical, *self.defaults)
        }
        prepared = df.withColumns(
            {
                aliases[name]: coalesce(nan_to_null(name), lit(value))
                for name, value in self.defaults.items()
            }
        )
        for name in self.categorical:
            join_key = col("value").try_cast(df.schema[name].dataType).alias(name)
            rates = self.rates.filter(col("feature") == name).select(
                join_key, col("rate").alias(aliases[name])
            )
            prepared = lookup_join(prepared, rates, name, key_source=df).fillna(
                {aliases[name]: self.overall_rate}
            )
        return prepared, [aliases.get(name, name) for name in self.features]

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        prepared, input_cols = self._as_numbers(df)
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COLUMN, handleInvalid="keep"
        )
        return assembler.transform(prepared).select(*df.columns, FEATURES_COLUMN)

    def with_margins(
        self, df: DataFrame, steps: Sequence[BoostingStep], skip: int = 0
    ) -> DataFrame:
        """Add ``margins``: the cumulative raw prediction after each boosting step, omitting the first ``skip``."""
        prior_steps = steps[:skip]
        output_steps = steps[skip:]
        num_features = len(self.features)

        @arrow_udf("array<double>")
        def compute_margins(features: pa.Array) -> pa.Array:
            columns = (
                features.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, num_features)
                .T.copy()
            )
            margins = [
                blocks.add_tree_margins(columns, np.zeros(len(features)), prior_steps)
            ]
            for step in output_steps:
                margins.append(blocks.add_tree_margins(columns, margins[-1], [step]))
            offsets = np.arange(len(features) + 1) * len(output_steps)
            return pa.ListArray.from_arrays(
                offsets, np.column_stack(margins[1:]).ravel()
            )

        prepared, input_cols = self._as_numbers(df)
        features = array(*[col(name).cast("double") for name in input_cols])
        return prepared.select(*df.columns, compute_margins(features).alias("margins"))


@dataclass(frozen=True)
class FraudModel:
    """Scores DataFrames and streaming micro-batches in the JVM. A newly trained boosted model also holds ``steps``."""

    inputs: Inputs
    trees: GBTClassificationModel | RandomForestRegressionModel
    steps: Sequence[BoostingStep] = field(default=(), compare=False, repr=False)

    @classmethod
    def boosted(
        cls,
        inputs: Inputs,
        trees: GBTClassificationModel,
        steps: Sequence[BoostingStep] = (),
    ) -> "FraudModel":
        """Wrap a GBT model, configuring it to add a single output column like the random forest does."""
        gbt_model = (
            trees.setFeaturesCol(FEATURES_COLUMN)
            .setPredictionCol("")
            .setRawPredictionCol("")
        )
        return cls(inputs, gbt_model.setProbabilityCol(OUTPUT_COLUMN), steps)

    @property
    def kind(self) -> str:
        return "boosted" if isinstance(self.trees, GBTClassificationModel) else "forest"

    def with_probability(
        self, df: DataFrame, output_col: str = "probability"
    ) -> DataFrame:
        """Add the fraud probability, which is null for rows missing a required feature."""
        scored = self.trees.transform(self.inputs.assemble(df))
        output = (
            vector_to_array(col(OUTPUT_COLUMN))[1]
            if self.kind == "boosted"
            else col(OUTPUT_COLUMN)
        )
        return scored.withColumn(output_col, when(self.inputs.complete(), output)).drop(
            FEATURES_COLUMN, OUTPUT_COLUMN
        )

    def with_bulk_probability(self, df: DataFrame) -> DataFrame:
        """Add the fraud probability to a large DataFrame, scoring boosted trees in vectorized batches.

        The result matches ``with_probability`` up to rounding.
        """
        if self.kind != "boosted":
            return self.with_probability(df)
        steps = self.leaf_steps(df.sparkSession)
        probability = when(
            self.inputs.complete(), 1 / (1 + exp(-2 * col("margins")[0]))
        )
        return (
            self.with_margins(df, steps, len(steps) - 1)
            .withColumn("probability", probability)
            .drop("margins")
        )

    def with_looked_up_probability(
        self,
        df: DataFrame,
        features_df: DataFrame,
        join_keys: Names,
        output_col: str = "probability",
    ) -> DataFrame:
        """Add ``has_features`` and the fraud probability to rows whose inputs all come from a feature table.

        The feature table is scored before the join, so each card is scored once however many payments it has.
        """
        scores = self.with_probability(features_df, output_col).select(
            *as_names(join_keys), lit(True).alias("has_features"), output_col
        )
        return lookup_join(df, scores, join_keys).select(
            *df.columns, isnotnull("has_features").alias("has_features"), output_col
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``probability``, ``score`` (0 to 1000) and ``prediction`` (1 if probability > 0.5)."""
        return self.with_probability(df).withColumns(
            {
                "scorable": self.inputs.complete(),
                "score": col("probability") * SCORE_SCALE,
                "prediction": prediction(),
            }
        )

    def shape(self) -> dict[str, int]:
        """Return the fitted ensemble's tree count, maximum tree depth and maximum leaf count."""
        trees = self.trees.trees
        return {
            "fitted_trees": len(trees),
            "fitted_depth": max(tree.depth for tree in trees),
            "fitted_leaves": max((tree.numNodes + 1) // 2 for tree in trees),
        }

    def leaf_steps(self, spark: SparkSession) -> list[BoostingStep]:
        """Return each tree of a boosted model as its splits and its leaves' contributions to the margin."""
        return list(self.steps) or read_steps(spark, self.trees)

    def with_margins(
        self, df: DataFrame, steps: Sequence[BoostingStep], skip: int = 0
    ) -> DataFrame:
        """Add cumulative ``margins`` for ``steps``, a prefix of ``leaf_steps``, omitting the first ``skip``."""
        return self.inputs.with_margins(df, steps, skip)

    def first_trees(self, spark: SparkSession, num_trees: int) -> "FraudModel":
        """Return a boosted model truncated to its first ``num_trees`` trees.

        Calls the JVM constructor directly because PySpark does not expose it.
        """
        java_model = self.trees._java_obj
        truncated = getattr(spark._jvm, java_model.getClass().getName())(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
            java_model.numFeatures(),
        )
        return FraudModel.boosted(
            self.inputs, GBTClassificationModel(truncated), self.steps[:num_trees]
        )

    def importances(self, spark: SparkSession, top_n: int = 15) -> DataFrame:
        """Return the ``top_n`` features by importance, measured as their fraction of the total impurity reduction."""
        importances = self.trees.featureImportances.toArray()
        if not importances.any():
            importances = importances + 1 / len(importances)
        ranked = sorted(
            zip(self.inputs.features, importances.tolist()),
            key=lambda pair: (-pair[1], pair[0]),
        )
        rows = [(rank, *pair) for rank, pair in enumerate(ranked[:top_n], 1)]
        return spark.createDataFrame(
            rows, "importance_rank int, feature string, importance double"
        )
