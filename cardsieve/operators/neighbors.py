"""Euclidean k-nearest-neighbour search using a spatially partitioned join instead of a cross join.

1. Deduplicate vectors. Only the smallest ids for each vector can be returned as neighbours, and payments
   with the same vector share one query.
2. Partition the space into cells with similar row counts and search each vector's own cell. This gives
   an upper bound on the distance to its true neighbours.
3. For the few vectors whose search radius crosses a boundary, also search the overlapping cells and merge the results.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from cardsieve.cluster import materialize, get_shuffle_partitions
from cardsieve.operators import kdtree
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import top_n_per_key

# Pickle kdtree by value with the UDFs, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(kdtree)

MIN_CELL_ROWS = 2_000
CELL_ROWS = 100_000
CELLS_PER_TASK = 8
MAX_CELL_DEPTH = 17
SAMPLES_PER_CELL = 32


def _fit_cells(
    candidates: DataFrame, axes: Sequence[str], cell_rows: int
) -> kdtree.SplitTree:
    """Fit cell boundaries on a sample. ``MAX_CELL_DEPTH`` limits the sample size and caps the boundaries at 3 MB."""
    spark = candidates.sparkSession
    n_rows = candidates.count()
    n_cells = max(
        ceil(n_rows / cell_rows),
        min(CELLS_PER_TASK * get_shuffle_partitions(spark), n_rows // MIN_CELL_ROWS),
        1,
    )
    tree = kdtree.SplitTree(min((n_cells - 1).bit_length(), MAX_CELL_DEPTH))
    if tree.depth:
        sample = candidates.select(*axes).sample(
            min(1.0, (SAMPLES_PER_CELL << tree.depth) / n_rows), seed=0
        )
        tree.fit(np.column_stack(sample.toArrow().columns))
    return tree


def _assign_cell(tree: kdtree.SplitTree, axes: Sequence[str]) -> Column:
    @arrow_udf("bigint")
    def find_cell(*coordinates: pa.Array) -> pa.Array:
        return pa.array(tree.home(np.column_stack(coordinates)))

    return find_cell(*axes)


def _neighboring_cells(
    tree: kdtree.SplitTree, axes: Sequence[str], search_radius: Column
) -> Column:
    @arrow_udf("array<bigint>")
    def find_other_cells(radius: pa.Array, *coordinates: pa.Array) -> pa.Array:
        points = np.column_stack(coordinates)
        point_idx, cell_ids = tree.within(points, radius.to_numpy())
        is_other = cell_ids != tree.home(points)[point_idx]
        return pa.ListArray.from_arrays(
            np.searchsorted(point_idx[is_other], np.arange(len(points) + 1)),
            cell_ids[is_other],
        )

    return find_other_cells(search_radius, *axes)


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    count: int,
    n_partitions: int,
) -> DataFrame:
    """Return ``hits`` for each query vector and cell: the cell's nearest candidates within ``radius``."""
    hit_type = StructType(
        [StructField("distance", DoubleType()), *candidates.schema["neighbor"].dataType]
    )
    schema = (
        StructType([queries.schema[axis] for axis in axes])
        .add("hits", ArrayType(hit_type))
        .toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        hits = pa.array([[]] * len(cell_queries), arrow_schema.field("hits").type)
        if len(cell_queries) and len(cell_candidates):
            cell_candidates = cell_candidates.take(
                pc.sort_indices(pc.struct_field(cell_candidates["neighbor"], 0))
            )
            points, query_points = (
                np.column_stack(side.select(axes).columns)
                for side in (cell_candidates, cell_queries)
            )
            query_idx, point_idx, distances = kdtree.find_nearest_neighbors(
                points, query_points, cell_queries["radius"].to_numpy(), count
            )
            neighbors = cell_candidates["neighbor"].combine_chunks().take(point_idx)
            flat_hits = pa.StructArray.from_arrays(
                [distances, *neighbors.flatten()], hit_type.names
            )
            hits = pa.ListArray.from_arrays(
                np.searchsorted(query_idx, np.arange(len(query_points) + 1)), flat_hits
            )
        return cell_queries.select(axes).append_column("hits", hits).cast(arrow_schema)

    left, right = (
        side.repartition(n_partitions, "cell").groupBy("cell")
        for side in (queries, candidates)
    )
    return left.cogroup(right).applyInArrow(search_cell, schema)


def with_neighbors(
    queries: DataFrame,
    table: DataFrame,
    features: Sequence[str],
    count: int = 10,
    key: str = "transaction_id",
    carry: Sequence[str] = (),
    slack: float = 0.0,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Add ``neighbors``: the ``count`` nearest rows of ``table`` by distance, then key, excluding self-matches.

    Each neighbour is a struct of ``distance``, ``key`` and the ``carry`` columns. Keys must be unique in
    ``table``. Rows with a missing feature are excluded as candidates and get an empty neighbour list.

    The search is exact by default. With ``slack``, another cell is searched only if it could contain a neighbour
    ``1 + slack`` times closer than the farthest one found, which avoids most cross-cell searches.
    """
    axes = [f"_x{i}" for i in range(len(features))]
    vector_cols = {
        axis: col(name).cast("double") + 0.0 for axis, name in zip(axes, features)
    }
    max_hits = count + 1

    table_vectors = table.dropna(subset=list(features)).withColumns(vector_cols)
    smallest_ids = top_n_per_key(table_vectors, axes, [key], max_hits, "_rank")
    candidates = materialize(
        smallest_ids.select(*axes, struct(key, *carry).alias("neighbor"))
    )
    tree = _fit_cells(candidates, axes, cell_rows)
    candidates = candidates.withColumn("cell", _assign_cell(tree, axes))
    n_partitions = min(1 << tree.depth, get_shuffle_partitions(table.sparkSession))

    query_vectors = queries.withColumns(vector_cols)
    distinct_vectors = (
        query_vectors.dropna(subset=list(features)).select(*axes).distinct()
    )
    same_cell_queries = distinct_vectors.withColumns(
        {"cell": _assign_cell(tree, axes), "radius": lit(float("inf"))}
    )
    same_cell_hits = materialize(
        _search_cells(same_cell_queries, candidates, axes, max_hits, n_partitions)
    )

    radius = coalesce(get("hits", max_hits - 1)["distance"], lit(float("inf")))
    cross_cell_queries = same_cell_hits.select(
        *axes, radius.alias("radius")
    ).withColumn(
        "cell", explode(_neighboring_cells(tree, axes, col("radius") / (1 + slack)))
    )
    # collect_list stays small: each cell contributes at most one short list per vector.
    cross_cell_hits = (
        _search_cells(cross_cell_queries, candidates, axes, max_hits, n_partitions)
        .where("size(hits) > 0")
        .groupBy(*axes)
        .agg(flatten(collect_list("hits")).alias("further"))
    )
    merged_hits = expr(
        f"coalesce(slice(sort_array(hits || further), 1, {max_hits}), hits) AS _hits"
    )
    all_hits = same_cell_hits.join(cross_cell_hits, axes, "left").select(
        *axes, merged_hits
    )

    neighbors = F.filter(coalesce("_hits", array()), lambda hit: hit[key] != col(key))
    return lookup_join(query_vectors, all_hits, axes).select(
        *queries.columns, F.slice(neighbors, 1, count).alias("neighbors")
    )
