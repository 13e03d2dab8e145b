"""Bin training rows into compact blocks of bin indices, distributed evenly across the cluster."""

import pickle
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from cardsieve.models.model import MAX_BINS, FEATURES_COLUMN

# Target rows per block, chosen so that a block's working arrays fit in the CPU cache.
BLOCK_ROWS = 32_000


def _weighted_bin_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, num_bins: int
) -> np.ndarray:
    """Return the midpoints that split the values into bins of roughly equal weight.

    Any part of ``total_weight`` not covered by ``weights`` is assigned to the value zero.
    """
    values, weights = values[values != 0], weights[values != 0]
    if total_weight > weights.sum():
        values = np.append(values, 0)
        weights = np.append(weights, total_weight - weights.sum())
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= num_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum().tolist()
    edge_indices = []
    target = total_weight / num_bins
    for i, (before, after) in enumerate(zip(cum_weights, cum_weights[1:])):
        if abs(before - target) < abs(after - target):
            edge_indices.append(i)
            target += total_weight / num_bins
    return midpoints[edge_indices]


def compute_bin_edges(
    df: DataFrame, num_rows: int, total_weight: int, seed: int
) -> list[np.ndarray]:
    """Compute the candidate split thresholds for each feature.

    The thresholds match those of MLlib's trees for the same seed: quantiles of a sample of about ``MAX_BINS ** 2``
    rows. Sampling goes through the JVM because PySpark does not expose the random number generator MLlib uses.
    """
    spark = df.sparkSession
    num_bins = min(MAX_BINS, num_rows)
    df = df.select(FEATURES_COLUMN, "weight")
    fraction = min(num_bins**2 / num_rows, 1)
    if fraction < 1:
        sample_seed = getattr(
            spark._jvm, "org.apache.spark.util.random.XORShiftRandom"
        )(seed).nextInt()
        sample = df._jdf.javaRDD().sample(False, fraction, sample_seed)
        df = DataFrame(
            spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
        )
    sample = df.select(vector_to_array(col(FEATURES_COLUMN)), "weight").toArrow()
    columns = sample[0].combine_chunks().flatten().to_numpy().reshape(len(sample), -1).T
    return [
        _weighted_bin_edges(
            column, sample[1].to_numpy(), fraction * total_weight, num_bins
        )
        for column in columns
    ]


def build_binned_blocks(
    df: DataFrame, num_rows: int, bin_edges: list[np.ndarray]
) -> RDD:
    """Bin all rows into numbered blocks. Block layout depends only on the input partitioning, not on the cluster."""
    num_partitions = df.rdd.getNumPartitions()
    blocks_per_partition = ceil(num_rows / num_partitions / BLOCK_ROWS)
    bin_dtype = np.min_scalar_type(max(map(len, bin_edges)))

    def pack_blocks(batches):
        parts = []
        for batch in filter(len, batches):
            columns = batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
            bins = np.array(
                [
                    edges.searchsorted(column)
                    for edges, column in zip(bin_edges, columns)
                ],
                bin_dtype,
            )
            parts.append(
                (
                    bins,
                    batch["is_fraud"].to_numpy().copy(),
                    batch["weight"].to_numpy().copy(),
                )
            )
            first_id = batch["partition"][0].as_py() * blocks_per_partition
        chunks = [
            np.array_split(np.concatenate(part, axis=-1), blocks_per_partition, axis=-1)
            for part in zip(*parts)
        ]
        for i, (bins, labels, weights) in enumerate(zip(*chunks)):
            if not np.isin(labels, (0, 1)).all() or (weights < 0).any():
                raise ValueError("a label is 0 or 1, and a weight is not negative")
            # Sort by weight, since subsampling is faster when equal weights are adjacent.
            order = weights.argsort(kind="stable")
            block = {
                "number": first_id + i,
                "bins": bins.take(order, axis=1),
                "signs": (2 * labels[order] - 1).astype(np.int8),
                "weights": weights[order].astype(
                    np.min_scalar_type(weights.max(initial=0))
                ),
            }
            yield pa.record_batch(
                {
                    "number": pa.array([first_id + i], pa.int32()),
                    "block": [pickle.dumps(block)],
                }
            )

    features = vector_to_array(col(FEATURES_COLUMN)).alias("features")
    blocks_df = df.select(
        features, "is_fraud", "weight", spark_partition_id().alias("partition")
    ).mapInArrow(pack_blocks, "number int, block binary")
    num_tasks = min(num_partitions, df.sparkSession.sparkContext.defaultParallelism)
    return blocks_df.repartitionById(num_tasks, "number").rdd.map(
        lambda row: pickle.loads(row.block)
    )
