"""Substring deduplication: remove passages that also appear in a document with a lower id.

Paragraphs (the lines of a text) are MinHashed and banded. Candidate pairs are verified by exact Jaccard similarity
and clustered into connected components, and each component is kept only in its first document. Consecutive short
lines are merged into paragraphs first. A copy that starts at a different line is merged differently, so short lines
are also matched exactly, using paragraph-length runs starting at every line. These runs overlap, so fuzzy matching
would transitively link a duplicate run to its unique neighbors.

Paragraph matching misses passages that are embedded in an otherwise different paragraph or have different line
breaks. To catch these, the same scan records the minimum hash in every sliding window of ``passage_words`` words
(winnowing; Schleimer, Wilkerson and Aiken, 2003). Windows whose minimum hashes collide are then compared in full,
and exact matches are removed as well.

Texts are tokenized on whitespace, with A-Z lowercased. Duplicates within a document are kept. Null and empty texts
are unchanged, and texts are searched without truncation. Rows with the same id and text are treated as one document
and get the same result; null ids sort last. Other columns are ignored, and empty input produces empty output.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cardsieve.cluster import repartition_if_single_split
from cardsieve.llm.arrays import (
    sizes_to_offsets,
    distinct,
    merge_spans,
    concat_ranges,
    find_run_starts,
)
from cardsieve.llm.linking import cluster_similar_texts
from cardsieve.llm.minhash import Similarity, compute_band_keys
from cardsieve.llm.steps import (
    to_keyed_rows,
    selective_join,
    merge_join,
    row_key,
    row_text,
    materialize,
    replace_text,
)
from cardsieve.llm.tasks import make_text_udf
from cardsieve.llm.words import Words

_SCAN_SCHEMA = """paragraphs array<struct<start: int, end: int, fingerprint: binary, size: bigint, buckets: array<bigint>>>,
    line_runs array<struct<start: int, end: int, group: bigint>>,
    contexts array<struct<start: int, end: int, anchor: bigint, group: bigint>>"""
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


@dataclass(frozen=True)
class Repeats:
    """Thresholds for detecting duplicate passages.

    A duplicate is a paragraph of at least ``paragraph_words`` words that matches another under ``similar``, or an
    exactly repeated sequence of at least ``passage_words`` words. Consecutive shorter lines count as a paragraph once
    they total ``paragraph_words`` words.
    """

    paragraph_words: int = 30
    passage_words: int = 50
    similar: Similarity = Similarity(miss_rate=1e-3, max_hashes=96)

    def __post_init__(self):
        if self.paragraph_words < 1 or not 1 <= self.passage_words <= 100:
            raise ValueError(
                "paragraph_words must be positive, and passage_words from 1 to 100"
            )

    @property
    def anchor_words(self) -> int:
        """Length of the word n-grams from which each window selects its minimum hash."""
        return max(1, self.passage_words // 4)


def _group_by_text(words: Words, starts: np.ndarray, **fields) -> pa.Array:
    """Group spans with sorted ``starts`` into one list of structs per text, using text-relative word offsets."""
    relative_starts = (starts - words.bounds[words.text_of(starts)]).astype(np.int32)
    if "end" in fields:
        fields["end"] = relative_starts + (fields["end"] - starts).astype(np.int32)
    structs = pa.StructArray.from_arrays(
        [relative_starts, *fields.values()], ["start", *fields]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.bounds), structs)


def _find_line_boundaries(words: Words) -> np.ndarray:
    """Return the word offset of each non-blank line, followed by the end offset of the last line."""
    newlines = np.flatnonzero(np.frombuffer(words.content, np.uint8) == ord("\n"))
    return distinct(
        np.concatenate([words.bounds, np.searchsorted(words.starts, newlines)])
    )


def _find_block_boundaries(
    words: Words, line_bounds: np.ndarray, min_words: int
) -> np.ndarray:
    """Split each text into blocks: one line of at least ``min_words`` words, or a maximal run of shorter lines."""
    is_long = np.diff(line_bounds) >= min_words
    return distinct(
        np.concatenate(
            [words.bounds, line_bounds[:-1][is_long], line_bounds[1:][is_long]]
        )
    )


def _merge_lines_into_paragraphs(
    line_bounds: np.ndarray, block_bounds: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return paragraph starts and ends, merging lines until each paragraph has at least ``min_words`` words.

    The last paragraph in a block includes any remaining lines.
    """
    boundaries = [block_bounds]
    starts = block_bounds[:-1]
    ends = block_bounds[1:]
    while len(starts):
        starts = line_bounds.take(
            np.searchsorted(line_bounds, starts + min_words), mode="clip"
        )
        has_next = ends - starts >= min_words
        starts, ends = starts[has_next], ends[has_next]
        boundaries.append(starts)
    boundaries = distinct(np.concatenate(boundaries))
    is_long = np.diff(boundaries) >= min_words
    return boundaries[:-1][is_long], boundaries[1:][is_long]


def _extract_line_runs(
    words: Words, line_bounds: np.ndarray, block_bounds: np.ndarray, min_words: int
) -> pa.Array:
    """Return the minimal runs of short lines with at least ``min_words`` words that start or end at each line.

    Identical runs share a ``group``. Any sequence of consecutive short lines with at least ``min_words`` words is
    fully covered by the runs it contains.
    """
    short_lines = np.flatnonzero(np.diff(line_bounds) < min_words)
    start_lines = np.concatenate(
        [
            short_lines,
            np.searchsorted(
                line_bounds, line_bounds[short_lines + 1] - min_words, "right"
            )
            - 1,
        ]
    )
    end_lines = np.concatenate(
        [
            np.searchsorted(line_bounds, line_bounds[short_lines] + min_words),
            short_lines + 1,
        ]
    )
    starts, ends = np.divmod(
        distinct(
            line_bounds.take(start_lines, mode="clip") << 32
            | line_bounds.take(end_lines, mode="clip")
        ),
        1 << 32,
    )
    is_valid = (ends - starts >= min_words) & (
        ends <= block_bounds[np.searchsorted(block_bounds, starts, "right")]
    )
    starts, ends = starts[is_valid], ends[is_valid]
    groups = np.frombuffer(
        b"".join(words.fingerprints(starts, ends).to_pylist()), np.int64
    )[::2].copy()
    return _group_by_text(words, starts, end=ends, group=groups)


def _extract_paragraphs(
    words: Words, line_bounds: np.ndarray, block_bounds: np.ndarray, repeats: Repeats
) -> pa.Array:
    starts, ends = _merge_lines_into_paragraphs(
        line_bounds, block_bounds, repeats.paragraph_words
    )
    shingles, sizes = words.shingles(starts, ends, repeats.similar.shingle_words)
    buckets = compute_band_keys(shingles, sizes, repeats.similar)
    return _group_by_text(
        words,
        starts,
        end=ends,
        fingerprint=words.fingerprints(starts, ends),
        size=sizes,
        buckets=buckets,
    )


def _extract_anchor_contexts(words: Words, repeats: Repeats) -> pa.Array:
    """Return spans of consecutive windows whose minimum hash (``anchor``) comes from the same n-gram occurrence.

    Identical windows have the same anchor, and identical spans share a ``group``.
    """
    ngram_starts = np.arange(max(0, len(words.starts) - repeats.anchor_words + 1))
    hashes = words.run_hashes(ngram_starts, ngram_starts + repeats.anchor_words)
    window_mins = (hashes >> 32 << 32) | ngram_starts.astype(np.uint64)
    covered = 1
    ngrams_per_window = repeats.passage_words - repeats.anchor_words + 1
    while step := min(covered, ngrams_per_window - covered):
        window_mins = np.minimum(window_mins[:-step], window_mins[step:])
        covered += step
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - repeats.passage_words + 1, 0)
    )
    anchor_changes = find_run_starts(window_mins[window_starts])
    starts = window_starts[anchor_changes]
    ends = (
        starts
        + np.diff(anchor_changes, append=len(window_starts))
        + repeats.passage_words
        - 1
    )
    anchors = hashes[window_mins[starts].astype(np.uint32)]
    groups = words.run_hashes(starts, ends)
    return _group_by_text(
        words,
        starts,
        end=ends,
        anchor=anchors.view(np.int64),
        group=groups.view(np.int64),
    )


def _scan(repeats: Repeats, texts: pa.Array) -> pa.Array:
    words = Words(texts)
    line_bounds = _find_line_boundaries(words)
    min_words = repeats.paragraph_words
    block_bounds = _find_block_boundaries(words, line_bounds, min_words)
    fields = {
        "paragraphs": _extract_paragraphs(words, line_bounds, block_bounds, repeats),
        "line_runs": _extract_line_runs(words, line_bounds, block_bounds, min_words),
        "contexts": _extract_anchor_contexts(words, repeats),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_absolute_positions(
    words: Words, span_lists: pa.Array, field: str
) -> np.ndarray:
    """Convert the text-relative word offsets in ``field`` of each span to absolute positions in ``words``."""
    counts = span_lists.value_lengths().fill_null(0).to_numpy()
    return (
        np.repeat(words.bounds[:-1], counts)
        + span_lists.flatten().field(field).to_numpy()
    )


def _extract_excerpts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words(texts)
    byte_ranges = zip(
        words.starts[_to_absolute_positions(words, spans, "start")],
        words.ends[_to_absolute_positions(words, spans, "end") - 1],
    )
    excerpts = pa.array(
        [words.content[start:end] for start, end in byte_ranges], pa.string()
    )
    structs = pa.StructArray.from_arrays(
        [spans.flatten().field("node"), excerpts], ["node", "text"]
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(spans.value_lengths().to_numpy()), structs
    )


def _lookup_paragraph_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    span = struct("node", "origin.start", "origin.end")
    spans = materialize(
        wanted.groupBy(col("origin.key").alias("key")).agg(
            collect_list(span).alias("spans")
        )
    )
    excerpts_udf = make_text_udf(
        texts.sparkSession,
        _extract_excerpts,
        "array<struct<node: bigint, text: string>>",
    )
    return (
        selective_join(texts, spans, "key")
        .select(excerpts_udf("text", "spans").alias("found"))
        .select(inline("found"))
    )


def _hash_windows(width: int, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return every ``width``-word window within the sorted ``spans``, with its content hash as ``group``."""
    words = Words(texts)
    span_starts = _to_absolute_positions(words, spans, "start")
    starts = concat_ranges(
        span_starts,
        _to_absolute_positions(words, spans, "end") - span_starts - width + 1,
    )
    return _group_by_text(
        words, starts, group=words.run_hashes(starts, starts + width).view(np.int64)
    )


def _filter_cross_document(occurrences: DataFrame, column: str) -> DataFrame:
    doc_hash = xxhash64("key")
    shared_flags = occurrences.groupBy(column).agg(
        (F.min(doc_hash) < F.max(doc_hash)).alias("shared")
    )
    return merge_join(
        occurrences,
        materialize(shared_flags.filter("shared").select(column)),
        column,
        "left_semi",
    )


def _exclude_first_document(occurrences: DataFrame) -> DataFrame:
    """Return the occurrences that are not in the first document of their ``group``."""
    sort_key = struct(isnull("key.doc_id"), "key")
    key_ranges = occurrences.groupBy("group").agg(
        F.min(sort_key)["key"].alias("keeper"), F.max(sort_key)["key"].alias("last")
    )
    representatives = materialize(
        key_ranges.filter(col("keeper") != col("last")).drop("last")
    )
    return merge_join(occurrences, representatives, "group").filter(
        col("key") != col("keeper")
    )


def _find_duplicate_paragraphs(
    texts: DataFrame, scanned: DataFrame, repeats: Repeats
) -> DataFrame:
    paragraphs = scanned.select("key", inline("paragraphs"))
    with_origin = paragraphs.withColumn("origin", struct("key", "start", "end"))
    groups = cluster_similar_texts(
        with_origin, partial(_lookup_paragraph_texts, texts), repeats.similar
    )
    grouped = paragraphs.select("key", "start", "end", "fingerprint").join(
        groups, "fingerprint"
    )
    return _exclude_first_document(materialize(grouped.drop("fingerprint"))).select(
        "key", "start", "end"
    )


def _find_duplicate_windows(
    texts: DataFrame, scanned: DataFrame, repeats: Repeats
) -> DataFrame:
    """Return spans covering the windows that also appear in an earlier document.

    Duplicate contexts are returned whole. Only distinct contexts that share an anchor are compared window by window.
    """
    shared_contexts = materialize(
        _filter_cross_document(scanned.select("key", inline("contexts")), "anchor")
    )
    first_occurrence = F.min(
        struct(isnull("key.doc_id"), "key", struct("start", "end").alias("span"))
    ).alias("first")
    representatives = materialize(
        shared_contexts.groupBy("group", "anchor")
        .agg(first_occurrence)
        .select("group", "anchor", "first.key", "first.span")
    )
    duplicate_contexts = shared_contexts.join(
        representatives.select("group", col("key").alias("keeper")), "group"
    ).filter("key != keeper")
    spans = sort_array(collect_list("span")).alias("spans")
    candidates = materialize(
        _filter_cross_document(representatives, "anchor").groupBy("key").agg(spans)
    )
    width = repeats.passage_words
    hash_windows_udf = make_text_udf(
        texts.sparkSession,
        partial(_hash_windows, width),
        "array<struct<start: int, group: bigint>>",
    )
    window_hashes = selective_join(texts, candidates, "key").select(
        "key", hash_windows_udf("text", "spans").alias("found")
    )
    duplicate_windows = _exclude_first_document(
        materialize(window_hashes.select("key", inline("found")))
    )
    return duplicate_contexts.select("key", "start", "end").union(
        duplicate_windows.select("key", "start", col("start") + width)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words in ``spans`` and their trailing whitespace, keeping one newline where lines would merge."""
    words = Words(texts)
    starts, ends = merge_spans(
        _to_absolute_positions(words, spans, "start"),
        _to_absolute_positions(words, spans, "end"),
    )
    text_indices = words.text_of(starts)
    adjacent = np.flatnonzero(
        (starts[1:] == ends[:-1]) & (text_indices[1:] == text_indices[:-1])
    )
    starts = np.delete(starts, adjacent + 1)
    ends = np.delete(ends, adjacent)
    span_offsets = np.searchsorted(starts, words.bounds)
    cleaned_texts = []
    for i in range(len(texts)):
        segments = []
        position = words.offsets[i]
        text_end = words.offsets[i + 1]
        for start, end in zip(
            starts[span_offsets[i] : span_offsets[i + 1]],
            ends[span_offsets[i] : span_offsets[i + 1]],
        ):
            segment = words.content[position : words.starts[start]]
            position = words.starts[end] if end < words.bounds[i + 1] else text_end
            if position == text_end:
                segment = segment.rstrip()
            elif (
                segment
                and not segment.endswith(b"\n")
                and b"\n" in words.content[words.starts[start] : position]
            ):
                segment = segment.rstrip() + b"\n"
            segments.append(segment)
        cleaned_texts.append(b"".join(segments) + words.content[position:text_end])
    fields = [
        pa.array(cleaned_texts, pa.string()),
        words.counts,
        _group_by_text(words, starts, end=ends).cast(_SPANS_TYPE),
    ]
    return pa.StructArray.from_arrays(fields, ["text", "n_words", "removed"])


def _rewritten(docs: DataFrame, repeats: Repeats) -> DataFrame:
    spark = docs.sparkSession
    texts = repartition_if_single_split(docs.select("doc_id", "text")).select(
        row_key(), "text"
    )
    scan_udf = make_text_udf(spark, partial(_scan, repeats), _SCAN_SCHEMA)
    scanned = materialize(
        texts.select("key", scan_udf("text").alias("found")).select("key", "found.*")
    )
    removals = _find_duplicate_paragraphs(texts, scanned, repeats).union(
        _find_duplicate_windows(texts, scanned, repeats)
    )
    removals = removals.union(
        _exclude_first_document(scanned.select("key", inline("line_runs"))).select(
            "key", "start", "end"
        )
    )
    spans = materialize(
        removals.groupBy("key").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    remove_spans_udf = make_text_udf(
        spark,
        _remove_spans,
        "text string, n_words bigint, removed array<struct<start: int, end: int>>",
    )
    result = merge_join(to_keyed_rows(docs), spans, "key", "left").select(
        "row", remove_spans_udf(row_text(), "spans").alias("cut")
    )
    text = when(row_text().isNotNull(), col("cut.text")).alias("text")
    return result.select("row", text, "cut.n_words", "cut.removed")


def find_duplicate_passages(docs: DataFrame, repeats: Repeats = Repeats()) -> DataFrame:
    """Return the removed spans and remaining text for each row of ``docs``.

    The columns are ``doc_id``, ``n_words``, ``n_removed_words``, ``removed`` (zero-based word spans with an
    exclusive ``end``) and the remaining ``text``.
    """
    num_removed = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    deduplicated = _rewritten(docs.select("doc_id", "text"), repeats)
    return deduplicated.select(
        "row.doc_id", "n_words", num_removed.alias("n_removed_words"), "removed", "text"
    )


def drop_duplicate_passages(docs: DataFrame, repeats: Repeats = Repeats()) -> DataFrame:
    """Remove duplicate passages from ``text``, preserving all rows and columns of ``docs``."""
    return replace_text(docs, _rewritten(docs, repeats))
