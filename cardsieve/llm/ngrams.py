"""Integer encoding and sharded counting of word n-grams.

The most frequent words (the head) have global ids shared by all tasks. Other words are rare and identified by a 64-bit
hash. Each set of n-grams stores the hashes of its own rare words, so no task needs the full vocabulary.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cardsieve.cluster import get_shuffle_partitions
from cardsieve.llm.arrays import (
    sizes_to_offsets,
    distinct,
    lookup_sorted,
    concat_ranges,
    find_run_starts,
    splitmix64,
)
from cardsieve.llm.packing import group_indices_by_shard, pack, unpack
from cardsieve.llm.steps import LARGE_ROW_WRITE_OPTIONS, materialize
from cardsieve.llm.tasks import Batches, map_partitions, records, slice_text_batches
from cardsieve.llm.words import WHITESPACE, Words

ID_BITS = 32
BEGIN, END, UNKNOWN, FIRST_WORD = range(4)
FIRST_RARE_ID = 1 << 21
MAX_HEAD_WORDS = FIRST_RARE_ID - FIRST_WORD

# Common punctuation separates words. Other symbols stay attached, which makes the word out-of-vocabulary.
SEPARATORS = WHITESPACE + b'.,;:"()'

# Approximate maximum number of words per shard. Their trigrams take about 100 MB during scoring.
WORDS_PER_SHARD = 1 << 20

PACKED_COUNTS_SCHEMA = "shard int, packed binary"


@dataclass(frozen=True)
class Grams:
    """N-grams stored as columns of word ``ids``. Ids from ``FIRST_RARE_ID`` up refer to the sorted ``rare`` hashes.

    Rows are ordered (middle, first, last) for trigrams and (middle, last) for bigrams. All rows but the last
    therefore form the context, and sorting makes n-grams with the same context contiguous.
    """

    ids: np.ndarray
    rare: np.ndarray

    @classmethod
    def of_rare(cls, hashes: np.ndarray) -> "Grams":
        """Build unigrams from sorted rare-word ``hashes``."""
        return cls(FIRST_RARE_ID + np.arange(len(hashes))[None], hashes)

    def among(self, rare_hashes: np.ndarray) -> np.ndarray:
        """Return the ids remapped to ``rare_hashes``. Rare words missing from it become ``UNKNOWN``."""
        ids = self.ids.flatten()
        rare_indices = np.flatnonzero(ids >= FIRST_RARE_ID)
        new_indices = lookup_sorted(rare_hashes, self.rare)
        ids[rare_indices] = np.where(
            new_indices < 0, UNKNOWN, new_indices + FIRST_RARE_ID
        )[ids[rare_indices] - FIRST_RARE_ID]
        return ids.reshape(self.ids.shape)

    def take(self, indices: np.ndarray) -> "Grams":
        """Select the n-grams at ``indices``, dropping unreferenced rare-word hashes."""
        ids = self.ids.take(indices, axis=1)
        is_rare = ids >= FIRST_RARE_ID
        used_ids, inverse = np.unique(ids[is_rare], return_inverse=True)
        ids[is_rare] = inverse + FIRST_RARE_ID
        return Grams(ids, self.rare[used_ids - FIRST_RARE_ID])


NgramCounts = tuple[Grams, np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """Head word ids, assigned by descending frequency, and the partitioning of contexts into shards.

    ``ids`` is aligned with the sorted ``hashes`` and ends with a sentinel for all other words. The middle word is the
    shard key, because all statistics for a trigram's probability except the unigram are keyed by it. To handle skew,
    a head word too frequent for one shard is spread over ``homes`` shards, using the first word as the salt.
    """

    hashes: np.ndarray
    ids: np.ndarray
    homes: np.ndarray
    shards: int

    def __len__(self) -> int:
        return len(self.homes)

    def trigrams(self, texts: pa.Array) -> tuple[Grams, np.ndarray]:
        """Return the trigrams and their count per text: one per word, plus one for the end token."""
        words = Words(texts, SEPARATORS)
        encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
        # Lookups are several times faster in sorted order.
        order = np.argsort(encoded.dictionary.to_numpy())
        hashes = encoded.dictionary.to_numpy()[order]
        ids = np.empty(len(order), np.int64)
        ids[order] = self.ids[lookup_sorted(self.hashes, hashes)]
        rare_indices = np.flatnonzero(ids[order] == UNKNOWN)
        ids[order[rare_indices]] = FIRST_RARE_ID + np.arange(len(rare_indices))
        offsets = sizes_to_offsets(words.counts + 3)
        padded = np.full(offsets[-1], BEGIN, np.int64)
        padded[concat_ranges(offsets[:-1] + 2, words.counts)] = ids[
            encoded.indices.to_numpy()
        ]
        padded[offsets[1:] - 1] = END
        sizes = words.counts + (words.counts > 0)
        starts = concat_ranges(offsets[:-1], sizes)
        return (
            Grams(
                np.stack([padded[starts + 1], padded[starts], padded[starts + 2]]),
                hashes[rare_indices],
            ),
            sizes,
        )

    def homes_of(self, ngrams: Grams) -> np.ndarray:
        """Return the number of shards that each word in row 0 is spread over."""
        return np.where(
            ngrams.ids[0] < FIRST_RARE_ID,
            self.homes.take(ngrams.ids[0], mode="clip"),
            1,
        )

    def home(self, ngrams: Grams, salt: np.ndarray | int = 0) -> np.ndarray:
        """Return the shard of each word in row 0 for ``salt``. Each of a word's salts maps to a different shard."""
        return (_hash_words(ngrams, 0) + salt) % self.shards

    def shard(self, trigrams: Grams) -> np.ndarray:
        return self.home(trigrams, _hash_words(trigrams, 1) % self.homes_of(trigrams))


def _hash_words(ngrams: Grams, row: int) -> np.ndarray:
    """Return a 32-bit hash of each word in ``row`` that is stable across sets of n-grams."""
    word_keys = ngrams.ids[row].copy()
    rare_indices = np.flatnonzero(word_keys >= FIRST_RARE_ID)
    word_keys[rare_indices] = ngrams.rare[word_keys[rare_indices] - FIRST_RARE_ID]
    return (splitmix64(word_keys) >> 32).view(np.int64)


def _count_words(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        hashes, counts = np.unique(
            Words(batch["text"], SEPARATORS).hashes.view(np.int64), return_counts=True
        )
        yield pa.record_batch({"word": hashes, "uses": counts})


def learn_vocabulary(texts: DataFrame, head_words: int) -> Vocabulary:
    """Build a vocabulary of at most ``head_words`` most frequent words. Tied words are kept or dropped together."""
    if not 0 <= head_words <= MAX_HEAD_WORDS:
        raise ValueError(f"from 0 to {MAX_HEAD_WORDS} words can be broadcast")
    partial_counts = map_partitions(texts, _count_words, "word bigint, uses bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    # Safe to collect: N words have fewer than sqrt(2N) distinct frequencies.
    histogram = (
        word_counts.groupBy("uses").count().toArrow().sort_by([("uses", "descending")])
    )
    frequencies = histogram["uses"].to_numpy()
    num_words = histogram["count"].to_numpy()
    exceeds_limit = np.cumsum(num_words) > head_words
    total_words = int(frequencies @ num_words)
    head = word_counts.filter(
        col("uses") > int(frequencies[exceeds_limit].max(initial=0))
    ).toArrow()
    head = head.sort_by([("uses", "descending"), ("word", "ascending")])
    num_shards = max(
        get_shuffle_partitions(texts.sparkSession), total_words // WORDS_PER_SHARD + 1
    )
    counts_by_id = np.concatenate([[0] * FIRST_WORD, head["uses"].to_numpy()])
    shards_per_word = np.clip(
        np.ceil(counts_by_id * (4 * num_shards / max(total_words, 1))), 1, num_shards
    ).astype(np.int32)
    hashes = head["word"].to_numpy()
    order = np.argsort(hashes)
    ids = np.append(order + FIRST_WORD, UNKNOWN).astype(np.int32)
    return Vocabulary(hashes[order], ids, shards_per_word, num_shards)


def pack_with_rare(
    rare_hashes: np.ndarray, keys: np.ndarray, *values: np.ndarray
) -> bytes:
    """Serialize like ``pack``, with ``rare_hashes`` as a length-prefixed header."""
    return (
        len(rare_hashes).to_bytes(4, "little")
        + rare_hashes.astype("<i8").tobytes()
        + pack(keys, *values)
    )


def unpack_with_rare(packed: bytes, num_value_cols: int) -> list[np.ndarray]:
    """Deserialize the rare-word hashes, the keys and ``num_value_cols`` value columns."""
    rare_hashes = np.frombuffer(
        packed, "<i8", int.from_bytes(packed[:4], "little"), 4
    ).astype(np.int64)
    return [rare_hashes, *unpack(packed[4 + rare_hashes.nbytes :], num_value_cols)]


def pack_counts(ngrams: Grams, counts: np.ndarray) -> bytes:
    """Serialize sorted n-grams and their counts. A count that overflows 32 bits is split into entries summing to it."""
    if counts.max(initial=0) < 1 << 32:
        return pack_with_rare(ngrams.rare, *ngrams.ids, counts)
    num_entries = (counts >> 31) + 1
    split_counts = np.full(num_entries.sum(), 1 << 31)
    split_counts[sizes_to_offsets(num_entries)[:-1]] = counts & ((1 << 31) - 1)
    return pack_with_rare(
        ngrams.rare, *np.repeat(ngrams.ids, num_entries, axis=1), split_counts
    )


def unpack_counts(packed: bytes, length: int) -> NgramCounts:
    """Deserialize the count entries for n-grams of ``length`` words."""
    rare_hashes, *ids, counts = unpack_with_rare(packed, length)
    return Grams(np.stack(ids), rare_hashes), counts


def to_packed_batch(shard_payloads: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Build a ``PACKED_COUNTS_SCHEMA`` record batch from ``(shard, packed)`` pairs."""
    rows = [{"shard": shard, "packed": packed} for shard, packed in shard_payloads]
    return pa.RecordBatch.from_pylist(
        rows, pa.schema([("shard", pa.int32()), ("packed", pa.binary())])
    )


def shard_key_counts(
    shard_ids: np.ndarray, keys: np.ndarray, *counts: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted ``keys`` and their ``counts`` into one ``PACKED_COUNTS_SCHEMA`` row per shard."""
    columns = (keys, *counts)
    return to_packed_batch(
        (shard, pack(*(column[indices] for column in columns)))
        for shard, indices in group_indices_by_shard(shard_ids)
    )


def shard_ngram_counts(
    shard_ids: np.ndarray, ngrams: Grams, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted ``ngrams`` and their ``counts`` into one ``PACKED_COUNTS_SCHEMA`` row per shard."""
    return to_packed_batch(
        (shard, pack_counts(ngrams.take(indices), counts[indices]))
        for shard, indices in group_indices_by_shard(shard_ids)
    )


def ids_to_keys(ids: np.ndarray) -> np.ndarray:
    """Encode each column of one or two ids as a single integer key."""
    return ids[0] if len(ids) == 1 else ids[0] << ID_BITS | ids[1]


def count_ngrams(ngrams: Grams, counts: np.ndarray | None = None) -> NgramCounts:
    """Return the sorted distinct n-grams with their summed ``counts``, or their occurrence counts if none are given."""
    keys = ids_to_keys(ngrams.ids[:2])
    for row in ngrams.ids[2:]:
        keys = np.unique(keys, return_inverse=True)[1] << ID_BITS | row
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    totals = (
        np.diff(starts, append=len(keys))
        if counts is None
        else np.add.reduceat(counts[order], starts)
    )
    return Grams(ngrams.ids.take(order[starts], axis=1), ngrams.rare), totals


def union_rare_hashes(parts: Sequence[NgramCounts]) -> np.ndarray:
    """Return the sorted union of the rare-word hashes in ``parts``."""
    return distinct(np.concatenate([ngrams.rare for ngrams, _ in parts]))


def _merged(parts: Sequence[NgramCounts]) -> NgramCounts:
    rare_hashes = union_rare_hashes(parts)
    ids = np.concatenate([ngrams.among(rare_hashes) for ngrams, _ in parts], axis=1)
    return count_ngrams(
        Grams(ids, rare_hashes), np.concatenate([counts for _, counts in parts])
    )


def merge_packed_ngram_counts(payloads: Iterable[bytes], length: int) -> NgramCounts:
    """Merge packed counts like ``merge_packed_counts``, for n-grams of ``length`` words."""
    empty = np.zeros(0, np.int64)
    parts = [(Grams(empty.reshape(length, 0), empty), empty)]
    num_buffered = 0
    for packed in payloads:
        if num_buffered > WORDS_PER_SHARD:
            parts, num_buffered = [_merged(parts)], 0
        parts.append(unpack_counts(packed, length))
        num_buffered += len(parts[-1][1])
    return _merged(parts)


def sum_by_key(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Return the sorted distinct keys across ``parts`` and the per-key sum of each value column."""
    keys, *counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in counts),
    ]


def merge_packed_counts(
    payloads: Iterable[bytes], num_count_cols: int = 1
) -> list[np.ndarray]:
    """Return sorted keys and their summed counts. Memory scales with distinct keys, not with the number of payloads."""
    parts = [[np.zeros(0, np.int64)] * (1 + num_count_cols)]
    num_buffered = 0
    for packed in payloads:
        parts.append(unpack(packed, num_count_cols))
        num_buffered += len(parts[-1][0])
        if num_buffered > WORDS_PER_SHARD:
            parts, num_buffered = [sum_by_key(parts)], 0
    return sum_by_key(parts)


def repartition_by_shard(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Co-locate and sort rows by ``shard`` and ``copy``, assigning shards and replicas to partitions round-robin."""
    partitioned = df.repartitionById(
        get_shuffle_partitions(df.sparkSession), col("shard") + col("copy")
    )
    return partitioned.sortWithinPartitions("shard", "copy", *sort_cols)


def iter_shard_rows(batches: Batches) -> Iterator[tuple[int, Iterator[dict]]]:
    """Yield ``(shard, rows)`` for each shard replica in a partition produced by ``repartition_by_shard``."""
    return (
        (shard, rows)
        for (shard, _), rows in groupby(records(batches), itemgetter("shard", "copy"))
    )


def count_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return a histogram of ``counts`` with bins 1, 2, 3, 4 and 5 or more."""
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:]


def _sum_shard_counts(length: int, batches: Batches) -> Batches:
    for shard, rows in iter_shard_rows(batches):
        ngrams, counts = merge_packed_ngram_counts(
            (row["packed"] for row in rows), length
        )
        row = to_packed_batch([(shard, pack_counts(ngrams, counts))])
        yield row.append_column("spectrum", pa.array([count_of_counts(counts)]))


def aggregate_counts(partial_counts: DataFrame, length: int) -> DataFrame:
    """Sum counts of ``length``-word n-grams into one materialized row per shard, with a ``spectrum`` histogram."""
    partitioned = repartition_by_shard(partial_counts.withColumn("copy", lit(0)))
    totals = map_partitions(
        partitioned,
        partial(_sum_shard_counts, length),
        f"{PACKED_COUNTS_SCHEMA}, spectrum array<bigint>",
    )
    return materialize(totals, **LARGE_ROW_WRITE_OPTIONS)
