"""Gradient boosting with logistic loss (Friedman, 2001), fitting several hyperparameter sets at once.

Rows are binned once and cached on the executors along with each fit's margins. Within a round, one Spark aggregation
per tree level builds the residual histograms for all fits, by node, feature and bin. Histogram size is independent of
the row count. Only the lower-weight child of a split is aggregated; its sibling is derived by histogram subtraction.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil, inf, sqrt

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardsieve.functions.draws import DEFAULT_SEED
from cardsieve.models import blocks
from cardsieve.models.binning import compute_bin_edges, build_binned_blocks
from cardsieve.models.trees import Tree

# Margins are recomputed from the binned blocks at this interval to keep the RDD lineage short.
LINEAGE_ROUNDS = 15

# Above this many tasks, use treeReduce to merge partial sums on the executors first.
MAX_DIRECT_TASKS = 32


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters.

    ``min_child_weight`` is the minimum number of rows per leaf. Trees grow level-wise; if ``max_depth`` would allow
    more than ``num_leaves`` leaves, the minimum leaf size is raised to enforce that limit. ``subsample`` is the
    fraction of rows sampled per tree, and ``colsample_bytree`` is the fraction of features considered per split.

    All ``rounds`` are kept unless early stopping is configured and there is a holdout set. With ``patience``, the model
    is truncated to the round with the best holdout AUC after that many rounds without improvement. With ``least_gain``,
    boosting stops when a round's relative reduction in holdout loss is below ``least_gain`` times the learning rate;
    unlike AUC, this does not require ranking the rows.
    """

    learning_rate: float = 0.05
    num_leaves: int = 31
    max_depth: int = 6
    rounds: int = 100
    min_child_weight: float = 1.0
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    patience: int | None = None
    least_gain: float | None = None
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.num_leaves < 2 or (self.patience is not None and self.patience < 1):
            raise ValueError(
                "a tree needs two leaves, and patience is at least one round"
            )
        if self.rounds < 1 or self.max_depth < 0:
            raise ValueError("boosting needs a round, and a depth is not negative")
        if not all(
            0 < rate <= 1
            for rate in (
                self.learning_rate,
                self.subsample,
                min(self.colsample_bytree, 1),
            )
        ):
            raise ValueError(
                "the learning rate and the shares of rows and features lie above 0 and up to 1"
            )

    def least_leaf_share(self, rows: int) -> float:
        """Return the minimum fraction of all training rows that a leaf must contain."""
        min_leaf_rows = ceil(self.min_child_weight)
        if 2**self.max_depth > self.num_leaves:
            # The subsample size is random, but exceeds its mean by six standard deviations only once in a billion.
            max_sample_size = rows * self.subsample + 6 * sqrt(
                rows * self.subsample * (1 - self.subsample)
            )
            min_leaf_rows = max(
                min_leaf_rows,
                int(min(max_sample_size, rows) / (self.num_leaves + 1)) + 1,
            )
        return min(max(min_leaf_rows - 0.5, 0) / rows, 0.49)


class _TreeBuilder:
    """Grows a tree level-wise. ``wanted`` lists the nodes awaiting histograms, and is empty once the tree is done."""

    def __init__(self, params: Boosting, train_weight: int, round_no: int):
        self.params = params
        self.least_weight = max(params.least_leaf_share(train_weight) * train_weight, 1)
        self.rate = params.learning_rate if round_no else 1.0
        self.generator = np.random.default_rng([params.seed % 2**64, round_no]).spawn(
            1
        )[0]
        self.splits, self.gains, self.totals = [], [], []
        self.wanted, self.parents, self.depth = [0], [], 0

    def deepen(self, hists: np.ndarray) -> None:
        """Split each node at the deepest level to maximize variance reduction. Ties go to the first candidate."""
        nodes = self.wanted
        if self.depth:
            nodes = [*nodes, *(node + 1 if node % 2 else node - 1 for node in nodes)]
            hists = np.concatenate([hists, self.parents - hists])
        else:
            self.totals.append(hists[0, :, 0].sum(axis=1).tolist())
        self.wanted, self.parents, self.depth = [], [], self.depth + 1
        left = hists.cumsum(axis=3)
        right = left[..., -1:] - left
        for i, gains in enumerate(self._gains(left, right)):
            feature, bin_idx = divmod(int(gains.argmax()), gains.shape[1])
            if gains[feature, bin_idx] <= 0 or self.depth > self.params.max_depth:
                continue
            child_totals = [
                side[i, :, feature, bin_idx].tolist() for side in (left, right)
            ]
            if (
                self.depth < self.params.max_depth
                and max(child_totals)[0] >= 2 * self.least_weight
            ):
                self.wanted.append(
                    len(self.totals) + child_totals.index(min(child_totals))
                )
                self.parents.append(hists[i])
            self.splits.append((nodes[i], feature, bin_idx))
            self.gains.append(float(gains[feature, bin_idx]))
            self.totals += child_totals

    def _gains(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each candidate split's variance reduction by node, feature and bin, or 0 for disallowed splits."""
        allowed = np.minimum(left[:, 0], right[:, 0]) >= self.least_weight
        if self.params.colsample_bytree < 1:
            feature_ranks = self.generator.random(allowed.shape[:2]).argsort(axis=1)
            allowed[
                feature_ranks >= ceil(self.params.colsample_bytree * allowed.shape[1])
            ] = False
        w_left = np.maximum(left[:, 0], 1)
        w_right = np.maximum(right[:, 0], 1)
        return (
            allowed
            * (w_left * w_right)
            * ((left[:, 1] / w_left - right[:, 1] / w_right) / (w_left + w_right)) ** 2
        )

    def finished(self, bin_edges: Sequence[np.ndarray], scale: float) -> Tree:
        splits = [
            (node, feature, float(bin_edges[feature][bin_idx]))
            for node, feature, bin_idx in self.splits
        ]
        weights = [weight for weight, _ in self.totals]
        means = [
            residual_sum / max(weight, 1) / scale
            for weight, residual_sum in self.totals
        ]
        return Tree(
            splits, [gain / scale**2 for gain in self.gains], weights, means, self.rate
        )


class _BoostingState:
    """Cached blocks, each holding the margins and subsampled weights of every active fit."""

    def __init__(self, binned: RDD):
        self.binned = self.current = binned.persist(StorageLevel.MEMORY_AND_DISK)
        self.outdated, self.trees, self.rounds = [], {}, 0

    def advance(
        self, new_steps: Mapping[int, list], sampling_args: Mapping[int, tuple]
    ) -> None:
        """Add the trees in ``new_steps`` to their fits and drop all other fits.

        ``sampling_args`` maps each fit to its subsample fraction and seed.
        """
        self.trees = {
            fit: [*self.trees.get(fit, []), *trees] for fit, trees in new_steps.items()
        }
        recompute, self.rounds = self.rounds % LINEAGE_ROUNDS == 0, self.rounds + 1
        broadcast_trees = self.binned.context.broadcast(
            self.trees if recompute else new_steps
        )

        def update(block: dict) -> dict:
            fits = {}
            for fit, trees in broadcast_trees.value.items():
                margins = (
                    np.zeros(len(block["signs"]))
                    if recompute
                    else block["fits"][fit][0]
                )
                weights = (
                    blocks.sample_weights(block, *sampling_args[fit])
                    if sampling_args
                    else block["weights"]
                )
                fits[fit] = (
                    blocks.add_tree_margins(block["bins"], margins, trees),
                    weights,
                )
            return block | {"fits": fits}

        if self.current is not self.binned:
            self.outdated.append(self.current)
        self.current = (
            (self.binned if recompute else self.current)
            .map(update)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def total(self, measure: Callable, fit_args: Mapping[int, tuple]) -> dict:
        """Sum ``measure`` over all blocks for each fit in ``fit_args``."""
        partials = self.current.map(
            lambda block: {
                fit: measure(block, fit, *args) for fit, args in fit_args.items()
            }
        )
        reduce_directly = partials.getNumPartitions() <= MAX_DIRECT_TASKS
        totals = (
            partials.reduce(blocks.add_up)
            if reduce_directly
            else partials.treeReduce(blocks.add_up)
        )
        while self.outdated:
            self.outdated.pop().unpersist()
        return totals

    def release(self) -> None:
        for rdd in (*self.outdated, self.current, self.binned):
            rdd.unpersist()


def boost(rows: DataFrame, settings: Sequence[Boosting]) -> Iterator[dict[int, Tree]]:
    """Yield each round's new tree for every active fit, keyed by the fit's index in ``settings``.

    ``rows`` must come from a ``TrainingSet``, and all settings must share one seed. A fit's trees do not depend on
    which other fits run alongside it. Rounds are computed lazily; close the iterator to free executor memory early.
    """
    (seed,) = {params.seed for params in settings}
    sizes_df = rows.groupBy("held_out").agg(count("*"), F.sum("weight"))
    sizes = {held_out: size for held_out, *size in sizes_df.collect()}
    (train_count, train_weight), (holdout_count, holdout_weight) = sizes[
        False
    ], sizes.get(True, (0, 0))
    bin_edges = compute_bin_edges(
        rows.filter("NOT held_out"), train_count, train_weight, seed
    )
    num_bins = max(map(len, bin_edges)) + 1
    # Residuals are at most 4, so at this scale every sum is an integer that a double represents exactly.
    scale = 2.0 ** (51 - train_weight.bit_length())
    losses = {
        fit: inf
        for fit, params in enumerate(settings)
        if params.least_gain is not None and holdout_weight
    }
    train = _BoostingState(
        build_binned_blocks(rows.filter("NOT held_out"), train_count, bin_edges)
    )
    holdout = (
        _BoostingState(
            build_binned_blocks(rows.filter("held_out"), holdout_count, bin_edges)
        )
        if losses
        else None
    )
    new_steps, round_no = dict.fromkeys(range(len(settings)), []), 0
    try:
        while new_steps:
            train.advance(
                new_steps,
                {
                    fit: (settings[fit].subsample, (seed % 2**64, round_no))
                    for fit in new_steps
                },
            )
            builders = {
                fit: _TreeBuilder(settings[fit], train_weight, round_no)
                for fit in new_steps
            }
            common_args = (num_bins, scale, round_no == 0)
            while pending := {
                fit: (b.splits, b.wanted, *common_args)
                for fit, b in builders.items()
                if b.wanted
            }:
                for fit, hists in train.total(blocks.histograms, pending).items():
                    builders[fit].deepen(hists)
            trees = {
                fit: builder.finished(bin_edges, scale)
                for fit, builder in builders.items()
            }
            new_steps = {
                fit: [(builders[fit].splits, tree.step[1])]
                for fit, tree in trees.items()
            }
            if holdout_steps := {
                fit: new_steps[fit] for fit in new_steps if fit in losses
            }:
                holdout.advance(holdout_steps, {})
                for fit, total_loss in holdout.total(
                    blocks.loss, dict.fromkeys(holdout_steps, ())
                ).items():
                    params, loss = settings[fit], total_loss / holdout_weight
                    if losses[
                        fit
                    ] - loss < params.learning_rate * params.least_gain * max(
                        loss, 0.01
                    ):
                        del trees[fit]
                    losses[fit] = loss
            if trees:
                yield trees
            round_no += 1
            new_steps = {
                fit: new_steps[fit] for fit in trees if round_no < settings[fit].rounds
            }
    finally:
        for state in filter(None, (train, holdout)):
            state.release()
