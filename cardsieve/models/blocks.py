"""Per-block gradient boosting computations that run on the executors.

A block holds its rows' ``bins`` (shaped features by rows), ``signs`` (1 for fraud, otherwise -1) and ``weights``.
A tree is a list of ``(node, feature, threshold)`` splits. Node 0 is the root, and split k creates nodes 2k + 1 and
2k + 2.
"""

import numpy as np


def assign_leaf_nodes(columns: np.ndarray, splits: list) -> np.ndarray:
    """Return the leaf node of each row. Values at or below a split's threshold go to the left child."""
    node_dtype = np.min_scalar_type(2 * len(splits)).type
    nodes = np.zeros(columns.shape[1], node_dtype)
    for split_idx, (node, feature, threshold) in enumerate(splits):
        child_offset = node_dtype(2 * split_idx + 2 - node) - (
            columns[feature] <= threshold
        ).view(np.uint8)
        nodes += (nodes == node).view(np.uint8) * child_offset
    return nodes


def add_tree_margins(
    columns: np.ndarray, margins: np.ndarray, trees: list
) -> np.ndarray:
    """Return ``margins`` plus the contributions of ``trees``, each given as a ``(splits, node_values)`` pair."""
    for splits, node_values in trees:
        margins = margins + node_values.take(assign_leaf_nodes(columns, splits))
    return margins


def sample_weights(block: dict, fraction: float, seed: tuple) -> np.ndarray:
    """Return subsampled row weights, keeping each payment that a row represents with probability ``fraction``."""
    weights = block["weights"]
    if fraction >= 1:
        return weights
    return (
        np.random.default_rng([*seed, block["number"]])
        .binomial(weights.astype(int), fraction)
        .astype(weights.dtype)
    )


def histograms(
    block: dict,
    fit: int,
    splits: list,
    nodes: list,
    width: int,
    scale: float,
    first: bool,
) -> np.ndarray:
    """Compute histograms of weight and residual sums, indexed by node, statistic, feature and bin.

    The ``first`` tree is fitted to the signs, and later trees to the negative gradient of the logistic loss. Residuals
    are quantized to integer multiples of ``1 / scale``, so their sums are exact and independent of order.
    """
    (margins, weights), bins, signs, offsets = (
        block["fits"][fit],
        block["bins"],
        block["signs"],
        0,
    )
    if splits:
        node_offsets = np.full(2 * len(splits) + 1, -1)
        node_offsets[nodes] = np.arange(len(nodes)) * width
        offsets = node_offsets.take(assign_leaf_nodes(bins, splits))
        row_indices = np.flatnonzero(offsets >= 0)
        margins, weights, bins, signs, offsets = (
            values.take(row_indices, axis=-1)
            for values in (margins, weights, bins, signs, offsets)
        )
    residuals = signs * (
        scale if first else np.rint(4 * scale / (1 + np.exp(2 * signs * margins)))
    )
    # Pack each row's weight and residual into a complex number to accumulate both in one operation.
    packed = np.empty(len(signs), complex)
    packed.real, packed.imag = weights, weights * residuals
    hists = np.zeros((len(bins), len(nodes) * width), complex)
    for feature_hist, column in zip(hists, bins):
        np.add.at(feature_hist, np.add(column, offsets, dtype=np.intp), packed)
    return (
        hists.view(float)
        .reshape(len(bins), len(nodes), width, 2)
        .transpose(1, 3, 0, 2)
        .copy()
    )


def loss(block: dict, fit: int) -> float:
    """Return the block's weighted sum of logistic losses."""
    return (
        2
        * np.logaddexp(0, -2 * block["signs"] * block["fits"][fit][0])
        * block["weights"]
    ).sum()


def add_up(totals: dict, more: dict) -> dict:
    for fit, value in more.items():
        totals[fit] += value
    return totals
