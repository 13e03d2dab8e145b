"""Cluster near-duplicate texts from MinHash buckets, verifying candidates on their full shingle sets.

The clusters match those of an all-pairs comparison within every bucket, but pairs are never materialized as rows.
Texts are assigned to tiles of bounded size, and each tile emits about one edge per text.

1. Exact duplicates are collapsed into one node before any comparison.
2. Each node that shares a bucket is assigned to one tile. The tiles of a large family (a group of candidate nodes)
   overlap, which connects most of the family at a cost linear in its size.
3. A bucket that still spans several components is resolved exactly: members outside its largest component are
   compared with all its other members. Pairs within the largest component need no further comparison.

Keys can be heavily skewed: one bucket or family may contain a third of all texts. Its rows are only ever aggregated,
or joined to a materialized table with one row per key, where adaptive query execution splits the skewed partitions.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.llm.arrays import (
    sizes_to_offsets,
    distinct,
    segment_ids,
    concat_ranges,
    find_run_starts,
)
from cardsieve.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    map_to_components,
    contract_edges,
)
from cardsieve.llm.minhash import Similarity
from cardsieve.llm.steps import merge_join, materialize
from cardsieve.llm.tasks import Batches, map_partitions, slice_text_batches
from cardsieve.llm.words import Words

# A tile is one or two chunks. A text's weight is its shingle count plus a fixed overhead, capping a chunk at ~1024 texts.
CHUNK_WEIGHT = 1 << 18
TEXT_WEIGHT = 256

_SHINGLES_PER_BLOCK = 1024


def pairwise_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return a matrix of the intersection sizes of every pair of different sets.

    Elements that occur in only one set are skipped. The rest are counted by blockwise multiplication of the incidence
    matrix, with each block restricted to the sets that occur in it.
    """
    elements = np.concatenate(sets)
    sort_order = np.argsort(elements, kind="stable")
    set_ids = segment_ids([len(members) for members in sets])[sort_order]
    starts = find_run_starts(elements[sort_order])
    sizes = np.diff(starts, append=len(elements))
    shared = np.flatnonzero(sizes > 1)
    shared = shared[np.argsort(set_ids[starts[shared]], kind="stable")]
    intersections = np.zeros((len(sets), len(sets)), np.int32)
    for offset in range(0, len(shared), _SHINGLES_PER_BLOCK):
        block = shared[offset : offset + _SHINGLES_PER_BLOCK]
        incidence = np.zeros((len(sets), len(block)), bool)
        incidence[
            set_ids[concat_ranges(starts[block], sizes[block])],
            segment_ids(sizes[block]),
        ] = True
        active_sets = np.flatnonzero(incidence.any(axis=1))
        matrix = incidence[active_sets].astype(np.float32)
        intersections[active_sets[:, None], active_sets] += (matrix @ matrix.T).astype(
            np.int32
        )
    return intersections


def _iter_shingle_sets(
    batches: Batches, shingle_size: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        shingles, sizes = words.shingles(
            words.bounds[:-1], words.bounds[1:], shingle_size
        )
        sets = map(distinct, np.split(shingles, sizes_to_offsets(sizes)[1:-1]))
        yield from zip(batch["tile"].to_numpy(), batch["component"].to_numpy(), sets)


def _find_tile_edges(batches: Batches, similarity: Similarity) -> Iterator[np.ndarray]:
    for _, members in groupby(
        _iter_shingle_sets(batches, similarity.shingle_words), itemgetter(0)
    ):
        _, components, sets = zip(*members)
        if len(sets) > 1:
            intersections = pairwise_intersection_sizes(list(sets))
            sizes = np.array([len(shingles) for shingles in sets], np.int32)
            left, right = np.nonzero(
                similarity.reached(
                    intersections, sizes[:, None] + sizes - intersections
                )
            )
            yield np.array(components)[np.stack([left, right])[:, left < right]]


def _verify_partition(similarity: Similarity, batches: Batches) -> Batches:
    return contract_edges(_find_tile_edges(batches, similarity))


def _verify_candidates(
    tile_assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compare the texts within each of their assigned ``tiles`` and merge the components of similar texts."""
    rows = merge_join(tile_assignments, texts.select("node", "text"), "node")
    tiles = rows.select(
        explode("tiles").alias("tile"), "component", "text"
    ).repartition("tile")
    edges = map_partitions(
        tiles.sortWithinPartitions("tile"),
        partial(_verify_partition, similarity),
        EDGE_SCHEMA,
    )
    return connected_components(edges)


def _count_chunks(weight: Column, chunk_weight: int) -> Column:
    return ceil(coalesce(F.sum(weight), lit(0)) / chunk_weight)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with the bucket's minimum node id as ``family``."""
    weight = (col("size") + TEXT_WEIGHT).alias("weight")
    members = nodes.select("node", weight, explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("family"), count("*").alias("members")
    )
    return materialize(
        merge_join(
            members,
            materialize(buckets.filter("members > 1").drop("members")),
            "bucket",
        )
    )


def _assign_overlapping_tiles(members: DataFrame, chunk_weight: int) -> DataFrame:
    """Assign each node a tile. A family's tiles form a tree, and one node in eight is replicated to the parent tile."""
    node_families = materialize(
        members.groupBy("node", "weight").agg(F.min("family").alias("family"))
    )
    families = materialize(
        node_families.groupBy("family").agg(
            _count_chunks(col("weight"), chunk_weight).alias("chunks")
        )
    )
    chunk = pmod(xxhash64("node"), col("chunks"))
    overlap_chunk = when(pmod(F.hash("node"), 8) == 0, shiftright(chunk, 1)).otherwise(
        chunk
    )
    tiles = array_distinct(
        array(xxhash64("family", chunk), xxhash64("family", overlap_chunk))
    )
    joined = node_families.join(families, "family")
    return materialize(
        joined.select("node", col("node").alias("component"), tiles.alias("tiles"))
    )


def _assign_remaining_tiles(
    members: DataFrame, components: DataFrame, chunk_weight: int
) -> DataFrame:
    """Assign tiles that cover every pair in a bucket, except pairs within the bucket's largest component.

    Buckets with the same largest component form one family, so a pair that shares many bands is compared only once.
    """
    labeled_members = materialize(
        map_to_components(
            members.withColumn("component", col("node")).drop("family"),
            "component",
            components,
        )
    )
    component_sizes = labeled_members.groupBy("bucket", "component").count()
    largest_component = F.max(struct("count", "component"))["component"].alias("family")
    unresolved_buckets = materialize(
        component_sizes.groupBy("bucket")
        .agg(largest_component, count("*").alias("parts"))
        .filter("parts > 1")
    )
    candidates = materialize(
        labeled_members.join(unresolved_buckets, "bucket")
        .select("family", "node", "component", "weight")
        .distinct()
    )
    outside_largest = col("component") != col("family")
    weight = col("weight")
    families = candidates.groupBy("family").agg(
        _count_chunks(when(outside_largest, weight), chunk_weight).alias("outer"),
        _count_chunks(when(~outside_largest, weight), chunk_weight).alias("inner"),
        (F.sum(weight) <= 2 * chunk_weight).alias("fits_a_tile"),
    )
    outer_chunks = col("outer")
    inner_chunks = col("inner")
    node_hash = xxhash64("node")
    chunk = when(outside_largest, pmod(node_hash, outer_chunks)).otherwise(
        outer_chunks + pmod(node_hash, inner_chunks)
    )
    paired_chunks = sequence(
        lit(0).cast("bigint"),
        when(outside_largest, outer_chunks + inner_chunks).otherwise(outer_chunks) - 1,
    )
    tiles = transform(
        paired_chunks,
        lambda other: xxhash64("family", least(chunk, other), greatest(chunk, other)),
    )
    tiles = when(col("fits_a_tile"), array("family")).otherwise(tiles)
    return materialize(
        candidates.join(materialize(families), "family").select(
            "node", "component", tiles.alias("tiles")
        )
    )


def cluster_similar_texts(
    signatures: DataFrame,
    load_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Assign a ``group`` id to each distinct ``fingerprint``. Transitively similar texts share a group.

    ``signatures`` has one row per text, with its ``fingerprint``, its ``size`` in shingles, its ``buckets`` and an
    ``origin`` that locates the source text. ``load_texts`` maps ``node`` and ``origin`` rows to ``node`` and ``text``
    rows, and only receives nodes that share a bucket. ``chunk_weight`` controls the tile size.
    """
    deduplicated = signatures.select(
        "fingerprint", "size", "buckets", "origin"
    ).dropDuplicates(["fingerprint"])
    nodes = materialize(deduplicated.withColumn("node", monotonically_increasing_id()))
    members = _find_candidate_buckets(nodes)
    candidate_nodes = nodes.select("node", "origin").join(
        members.select("node").distinct(), "node"
    )
    texts = materialize(load_texts(candidate_nodes).dropDuplicates(["node"]))
    initial_components = _verify_candidates(
        _assign_overlapping_tiles(members, chunk_weight), texts, similarity
    )
    merged_components = _verify_candidates(
        _assign_remaining_tiles(members, initial_components, chunk_weight),
        texts,
        similarity,
    )
    groups = materialize(
        map_to_components(
            nodes.select("fingerprint", col("node").alias("group")),
            "group",
            initial_components,
        )
    )
    return materialize(map_to_components(groups, "group", merged_components))
