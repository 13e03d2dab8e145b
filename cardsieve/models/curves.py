"""Per-round AUC learning curves and early stopping for boosted models."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx

from cardsieve.models.model import FraudModel, Inputs
from cardsieve.models.trees import BoostingStep
from cardsieve.operators.evaluation import area_under_roc

# Rounds evaluated per pass over the data. Each row is ranked once per round.
BLOCK_ROUNDS = 10

# Each round's margins are range-partitioned for sorting, with about RANGE_ROWS rows per range.
# BORDER_SHARE is the fraction of rows sampled to estimate the range boundaries.
RANGE_ROWS = 100_000
BORDER_SHARE = 0.002

# Number of Arrow batches a task combines when pre-aggregating tied margins.
BATCHES_PER_CHUNK = 20


@dataclass(frozen=True)
class LearningCurve:
    """The validation AUC of each round until stopping, and the model truncated to ``best_round``."""

    valid_auc: list[float | None]
    best_round: int
    model: FraudModel
    last_model: FraudModel

    @property
    def last_round(self) -> int:
        return len(self.valid_auc)


def apply_early_stopping(
    aucs: Iterable[float | None], patience: int
) -> tuple[int, list[float | None]]:
    """Return the best round (the earliest on ties) and the AUC history.

    Stops consuming ``aucs`` after ``patience`` rounds without improvement.
    """
    best_round, history = 1, []
    for auc in aucs:
        history.append(auc)
        if (auc or 0.0) > (history[best_round - 1] or 0.0):
            best_round = len(history)
        if len(history) - best_round >= patience:
            break
    return best_round, history


def _range_boundaries(
    sample: DataFrame, rounds: int, num_ranges: int
) -> list[list[float]]:
    """Estimate each round's margin boundaries for roughly equal-sized ranges. They never affect the results."""
    if num_ranges == 1:
        return [[]] * rounds
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    round_boundaries = sample.agg(
        *[percentile_approx(col("margins")[i], quantiles) for i in range(rounds)]
    ).first()
    return [boundaries or [] for boundaries in round_boundaries]


def _compress_label_runs(scored: DataFrame, boundaries: list[list[float]]) -> DataFrame:
    """Compress ``scored`` into far fewer weighted rows, each with a ``margin`` and its index ``place`` in ``margins``.

    In margin order, consecutive rows with the same label and no tie with the other label are merged at their lowest
    margin. This preserves the order of every fraud/genuine pair and leaves at most about two rows per fraud.
    """

    def sum_by_margin(
        margins: np.ndarray, genuine_weights: np.ndarray, fraud_weights: np.ndarray
    ) -> np.ndarray:
        distinct, inverse = np.unique(margins, return_inverse=True)
        return np.column_stack(
            [
                distinct,
                np.bincount(inverse, genuine_weights),
                np.bincount(inverse, fraud_weights),
            ]
        )

    def split_by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(
            pa.concat_batches, batched(filter(len, batches), BATCHES_PER_CHUNK)
        ):
            weights = [
                chunk["weight"].to_numpy() * (chunk["is_fraud"].to_numpy() == label)
                for label in (0, 1)
            ]
            for i, margins in enumerate(
                chunk["margins"].flatten().to_numpy().reshape(len(chunk), -1).T
            ):
                totals = sum_by_margin(margins, *weights)
                buffers = [
                    part.tobytes()
                    for part in np.split(
                        totals, totals[:, 0].searchsorted(boundaries[i])
                    )
                ]
                yield pa.record_batch(
                    {
                        "place": [i] * len(buffers),
                        "range": range(len(buffers)),
                        "steps": buffers,
                    }
                )

    def merge_label_runs(group: pa.Table) -> pa.Table:
        totals = sum_by_margin(
            *np.frombuffer(b"".join(group["steps"].to_pylist())).reshape(-1, 3).T
        )
        label_signs = np.sign(totals[:, 2]) - np.sign(totals[:, 1])
        run_starts = np.flatnonzero(
            (label_signs == 0) | (np.diff(label_signs, prepend=0) != 0)
        )
        weights = np.add.reduceat(totals[:, 1:], run_starts).astype(int)
        runs, labels = weights.nonzero()
        columns = {
            "margin": totals[run_starts[runs], 0],
            "is_fraud": labels,
            "weight": weights[runs, labels],
        }
        return pa.table(
            {"place": np.full(len(runs), group["place"][0].as_py()), **columns}
        )

    labelled = scored.select("is_fraud", "weight", "margins").dropna(
        subset=["is_fraud", "weight"]
    )
    partials = labelled.mapInArrow(
        split_by_range, "place bigint, range bigint, steps binary"
    ).filter("length(steps) > 0")
    schema = "place bigint, margin double, is_fraud bigint, weight bigint"
    return partials.groupBy("place", "range").applyInArrow(merge_label_runs, schema)


def auc_by_step(
    inputs: Inputs, steps: Iterable[BoostingStep], rows: DataFrame
) -> Iterator[float | None]:
    """Yield the exact AUC on weighted ``rows`` after each tree. ``steps`` is consumed lazily, one batch at a time."""
    prior_steps, num_ranges = [], rows.count() // RANGE_ROWS + 1
    for step_batch in batched(steps, BLOCK_ROUNDS):
        scored, sample = (
            inputs.with_margins(df, [*prior_steps, *step_batch], skip=len(prior_steps))
            for df in (rows, rows.sample(BORDER_SHARE, seed=0))
        )
        prior_steps += step_batch
        compressed_df = _compress_label_runs(
            scored, _range_boundaries(sample, len(step_batch), num_ranges)
        )
        auc_df = area_under_roc(
            compressed_df, "margin", by="place", weight="weight"
        ).select("place", "roc_auc")
        yield from map(dict(auc_df.collect()).get, range(len(step_batch)))


def auc_by_round(model: FraudModel, rows: DataFrame) -> Iterator[float | None]:
    """Apply ``auc_by_step`` to the trees of a fitted model."""
    return auc_by_step(model.inputs, model.leaf_steps(rows.sparkSession), rows)


def truncate_to_best_round(
    model: FraudModel, holdout: DataFrame, patience: int
) -> LearningCurve:
    """Truncate a fitted model to its best round by holdout AUC, using early stopping with the given ``patience``."""
    best, aucs = apply_early_stopping(auc_by_round(model, holdout), patience)
    return LearningCurve(
        aucs,
        best,
        *(
            model.first_trees(holdout.sparkSession, count)
            for count in (best, len(aucs))
        ),
    )
