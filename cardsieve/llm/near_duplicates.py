"""Near-duplicate detection using circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Texts are tokenized on whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle. Null,
empty and blank texts have no shingles and never match. Texts are hashed without truncation. Rows with the same id and
text are treated as one document and get the same result; null ids sort last. Other columns are never read, and
empty input produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct

from cardsieve.cluster import repartition_if_single_split
from cardsieve.llm.arrays import sizes_to_offsets, distinct
from cardsieve.llm.linking import CHUNK_WEIGHT, cluster_similar_texts
from cardsieve.llm.minhash import Similarity, compute_band_keys
from cardsieve.llm.steps import (
    to_keyed_rows,
    selective_join,
    merge_join,
    row_key,
    materialize,
)
from cardsieve.llm.tasks import make_text_udf
from cardsieve.llm.words import Words
from cardsieve.operators.joins import lookup_join


def _compute_lsh_keys(similarity: Similarity, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    starts, ends = words.bounds[:-1], words.bounds[1:]
    shingles, counts = words.shingles(starts, ends, similarity.shingle_words)
    shingle_sets = [
        distinct(part) for part in np.split(shingles, sizes_to_offsets(counts)[1:-1])
    ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    fields = [
        words.fingerprints(starts, ends),
        sizes,
        compute_band_keys(np.concatenate(shingle_sets), sizes, similarity),
    ]
    return pa.StructArray.from_arrays(fields, ["fingerprint", "size", "buckets"])


def _lookup_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    keys = materialize(wanted.withColumnRenamed("origin", "key"))
    return selective_join(docs.select(row_key(), "text"), keys, "key").select(
        "node", "text"
    )


def _assign_representatives(
    docs: DataFrame, similarity: Similarity, chunk_weight: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size`` and the key of its group's representative (``keeper``)."""
    lsh_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_lsh_keys, similarity),
        "fingerprint binary, size bigint, buckets array<bigint>",
    )
    texts = repartition_if_single_split(docs.select("doc_id", "text"))
    hashed_docs = materialize(
        texts.select(row_key(), lsh_udf("text").alias("signed")).select(
            "key", "signed.*"
        )
    )
    non_empty_docs = hashed_docs.filter("size > 0").withColumnRenamed("key", "origin")
    groups = cluster_similar_texts(
        non_empty_docs, partial(_lookup_texts, docs), similarity, chunk_weight
    )
    grouped = materialize(
        hashed_docs.drop("buckets")
        .join(groups, "fingerprint", "left")
        .drop("fingerprint")
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("keeper")
    representatives = materialize(
        grouped.filter(isnotnull("group")).groupBy("group").agg(min_key)
    )
    return lookup_join(grouped, representatives, "group").select(
        "key", "size", coalesce("keeper", "key").alias("keeper")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_weight: int = CHUNK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the lowest id in the document's connected component. The document with that id is kept.
    """
    return _assign_representatives(docs, similarity, chunk_weight).select(
        "key.doc_id",
        col("size").alias("n_shingles"),
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Repeated rows of a retained document (same id and text) are also deduplicated to one.
    """
    representatives = _assign_representatives(docs, similarity, CHUNK_WEIGHT).filter(
        col("key") == col("keeper")
    )
    key_counts = materialize(representatives.groupBy("key").count())
    rows = to_keyed_rows(docs)
    deduplicated = merge_join(
        rows, key_counts.filter("count = 1").select("key"), "key", "left_semi"
    )
    duplicate_keys = key_counts.filter("count > 1").select("key")
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            selective_join(rows, duplicate_keys, "key").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")
