"""Detect benchmark contamination in a corpus using Wu-Manber search over the benchmark items' word n-grams.

Text is split into words on ASCII whitespace, control characters and punctuation, with A-Z lowercased. The corpus is
searched map-side. The benchmark is broadcast in size-limited parts, each of which requires one corpus scan.

Null or empty texts have no words, in both the corpus and the benchmark, and texts are never truncated. Items with a
null id count toward matched words but are omitted from ``item_ids``. Duplicate documents each produce a row; duplicate
items count once. Extra columns are ignored. An empty corpus produces no rows, and an empty benchmark no matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    greatest,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from cardsieve.cluster import repartition_if_single_split
from cardsieve.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_spans,
    chunk_by_size,
    concat_ranges,
)
from cardsieve.llm.steps import to_keyed_rows, row_text, materialize
from cardsieve.llm.tasks import make_text_udf
from cardsieve.llm.words import NOT_ALPHANUMERIC, Words
from cardsieve.llm.wu_manber import WuManber
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import running_totals

_MATCH_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


@dataclass(frozen=True)
class Overlap:
    """Settings for n-gram overlap detection.

    A document is contaminated if matching windows cover at least one word and at least ``percent`` percent of its
    words. A window is ``window_words`` consecutive words of a benchmark item, or the entire item if it is shorter.
    Each benchmark part holds up to ``part_bytes`` of text, plus at most one item.
    """

    window_words: int = 13
    percent: int = 5
    part_bytes: int = 4 << 20

    def __post_init__(self):
        if self.window_words < 1 or self.part_bytes < 1:
            raise ValueError("window_words and part_bytes must be positive")


class _WindowIndex:
    """Inverted index from distinct fixed-length windows to the benchmark items that contain them."""

    def __init__(self, words: Words, item_indices: np.ndarray, length: int):
        counts = words.counts[item_indices] - length + 1
        windows = sliding_window_view(words.ids, length)[
            concat_ranges(words.bounds[item_indices], counts)
        ]
        patterns, window_ids = np.unique(windows, axis=0, return_inverse=True)
        self.matcher = WuManber(patterns)
        self.items = np.repeat(item_indices, counts)[
            np.argsort(window_ids, kind="stable")
        ]
        self.sizes = np.bincount(window_ids)
        self.bounds = sizes_to_offsets(self.sizes)

    def items_in(
        self, text_ids: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of the (text, item) pairs for these matches, each packed as ``text << 32 | item``."""
        pairs = distinct(text_ids << 32 | window_ids)
        text_ids = pairs >> 32
        window_ids = pairs & 0xFFFFFFFF
        for chunk in chunk_by_size(self.sizes[window_ids], 1 << 20):
            sizes = self.sizes[window_ids[chunk]]
            yield distinct(
                np.repeat(text_ids[chunk], sizes) << 32
                | self.items[concat_ranges(self.bounds[window_ids[chunk]], sizes)]
            )


class _BenchmarkSearcher:
    """Searcher for one benchmark part.

    Items shorter than a window are indexed separately so they do not reduce the Wu-Manber shifts for all patterns.
    """

    def __init__(self, items: pa.Table, window_words: int):
        words = Words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
        lengths = np.minimum(words.counts, window_words)
        self.vocabulary = words.vocabulary
        self.item_ids = items["item_id"].combine_chunks()
        self.windows = [
            _WindowIndex(words, np.flatnonzero(lengths == length), length)
            for length in set(lengths.tolist()) - {0}
        ]

    def search(self, texts: pa.Array) -> pa.Array:
        words = Words(texts, NOT_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[words.ids]
        )
        spans = [np.zeros((2, 0), np.int64)]
        pairs = [np.zeros(0, np.int64)]
        for index in self.windows:
            starts, window_ids = index.matcher.search(word_ids)
            ends = starts + index.matcher.length
            text_ids = words.text_of(starts)
            in_bounds = ends <= words.bounds[text_ids + 1]
            spans.append(np.stack([starts[in_bounds], ends[in_bounds]]))
            pairs.extend(index.items_in(text_ids[in_bounds], window_ids[in_bounds]))
        starts, ends = merge_spans(*np.hstack(spans))
        text_offsets = words.bounds[words.text_of(starts)]
        pairs = distinct(np.concatenate(pairs))
        hits = pa.StructArray.from_arrays(
            [starts - text_offsets, ends - text_offsets], ["start", "end"]
        )
        item_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        fields = {
            "n_words": words.counts,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds), hits
            ),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, self.item_ids.take(pairs & 0xFFFFFFFF)
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    items = benchmark.select(col("item_id").cast("string"), "text").filter(
        F.length("text") > 0
    )
    size = F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    if (items.select(size).first()[0] or 0) <= part_bytes:
        return [items]
    items = materialize(
        items.distinct().withColumn("draw", xxhash64("item_id", "text"))
    )
    part_map = running_totals(items, "draw", {"bytes": size}).select(
        "draw", expr(f"bytes_before div {part_bytes}")
    )
    items_with_part = materialize(items.join(part_map.toDF("draw", "part"), "draw"))
    part_ids = sorted(
        row.part for row in items_with_part.select("part").distinct().collect()
    )
    return [items_with_part.filter(col("part") == part_id) for part_id in part_ids]


def _search_benchmark_part(part: DataFrame, config: Overlap) -> Column:
    spark = part.sparkSession
    searcher = spark.sparkContext.broadcast(
        _BenchmarkSearcher(part.toArrow(), config.window_words)
    )
    return make_text_udf(
        spark, lambda texts: searcher.value.search(texts), _MATCH_SCHEMA
    )(row_text())


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by ``spans``, counting overlaps once. Spans must be sorted by start."""

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc.reach, span.end)
        words = acc.words + max_end - greatest(acc.reach, span.start)
        return struct(words.alias("words"), max_end.alias("reach"))

    return aggregate(
        spans,
        expr("named_struct('words', 0L, 'reach', 0L)"),
        add_span,
        lambda acc: acc.words,
    )


def _hits(docs: DataFrame, benchmark: DataFrame, config: Overlap) -> DataFrame:
    keyed_docs = to_keyed_rows(repartition_if_single_split(docs))
    prior_hits = None
    parts = _split_benchmark(benchmark, config.part_bytes)
    for part in parts:
        result = (
            keyed_docs
            if part is parts[-1]
            else keyed_docs.withColumn("row", struct(row_text()))
        )
        result = result.withColumn(
            "found", _search_benchmark_part(part, config)
        ).select("key", "row", "found.*")
        if part is not parts[-1]:
            hits = (
                result.filter(F.size("spans") > 0)
                .select("key", "spans", "item_ids")
                .dropDuplicates(["key"])
            )
            hits = hits if prior_hits is None else hits.union(prior_hits)
            aggregations = [
                flatten(collect_list(name)).alias(name)
                for name in ("spans", "item_ids")
            ]
            prior_hits = materialize(hits.groupBy("key").agg(*aggregations))
    if prior_hits is not None:
        result = lookup_join(
            result,
            prior_hits.toDF("key", "more_spans", "more_item_ids"),
            "key",
            key_source=keyed_docs,
        )
        result = result.withColumns(
            {
                name: coalesce(concat(name, f"more_{name}"), name)
                for name in ("spans", "item_ids")
            }
        )
    result = result.withColumns(
        {
            "spans": sort_array("spans"),
            "item_ids": sort_array(array_distinct("item_ids")),
        }
    )
    result = result.withColumns(
        {
            "n_hit": _count_covered_words(col("spans")),
            "item_ids": array_compact("item_ids"),
        }
    )
    n_hit = col("n_hit")
    return result.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= config.percent * col("n_words"))
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Overlap = Overlap()
) -> DataFrame:
    """Measure the overlap between each row of ``docs`` and the ``benchmark`` items (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by matching windows), their
    ``spans`` (0-based word offsets, ``end`` exclusive), the matched ``item_ids`` as sorted strings, and
    ``contaminated``.
    """
    hits = _hits(docs.select("doc_id", "text"), benchmark, config)
    return hits.select(
        "key.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Overlap = Overlap()
) -> DataFrame:
    """Filter out the contaminated rows of ``docs``, preserving all columns."""
    return _hits(docs, benchmark, config).filter(~col("contaminated")).select("row.*")
