"""An interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998) with sharded n-gram counts.

Only the head vocabulary (at most ``head_words`` frequent words) and its unigram probabilities are collected to the
driver. Rare-word, bigram and trigram counts grow with the training corpus and are never pruned, so texts are scored
by joining their trigrams to the shards.

A word's probability is its unigram probability times a context-dependent lift. The lift depends on the unigram
probability only for observed bigrams, so a shard needs unigrams only for the words in its own bigrams. The unigram
cost is added at the next trigram, which has the word in the middle and is therefore routed to the word's home shard.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardsieve.cluster import get_shuffle_partitions, repartition_if_single_split
from cardsieve.llm import ngrams
from cardsieve.llm.arrays import lookup_sorted, segment_ids, find_run_starts
from cardsieve.llm.ngrams import (
    BEGIN,
    END,
    FIRST_RARE_ID,
    MAX_HEAD_WORDS,
    ID_BITS,
    PACKED_COUNTS_SCHEMA,
    NgramCounts,
    Grams,
)
from cardsieve.llm.packing import group_indices_by_shard
from cardsieve.llm.steps import LARGE_ROW_WRITE_OPTIONS, materialize
from cardsieve.llm.tasks import Batches, map_partitions, records, slice_text_batches

# Fixed-point unit for costs (negative log probabilities), so that sums do not depend on task order.
_COST_UNIT = 2.0**-20

# Row kinds, in the order a shard reads them: counts (where the kind is the n-gram order), then lookup requests.
_UNIGRAMS, _BIGRAMS, _TRIGRAMS, _QUESTIONS = range(1, 5)
_LOOKUP_REQUEST_SCHEMA = f"{PACKED_COUNTS_SCHEMA}, texts binary, trigrams bigint"

# Fraction of texts sampled before scoring to detect skewed shards.
_SAMPLE_FRACTION = 0.02


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams seen one to four times.

    Falls back to half of 1, 2 and 3 if the corpus is too small or too uniform for a valid estimate.
    """
    counts = np.arange(1, 4)
    if np.all(count_of_counts > 0):
        estimate = (
            counts
            - (counts + 1)
            * count_of_counts[0]
            / (count_of_counts[0] + 2 * count_of_counts[1])
            * count_of_counts[1:]
            / count_of_counts[:-1]
        )
        if np.all(estimate > 0):
            return np.append(0.0, estimate)
    return np.append(0.0, counts / 2)


@dataclass(frozen=True)
class _UnigramModel:
    """Unigram probabilities from continuation counts, interpolated with a uniform distribution."""

    discount: np.ndarray
    total: int
    share: float

    def of(self, counts: np.ndarray) -> np.ndarray:
        return (counts - self.discount[np.minimum(counts, 3)]) / max(
            self.total, 1
        ) + self.share


class _NgramTable:
    """Lookup table for one n-gram order in one shard. Each value array ends with the default for missing keys."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray, discount: np.ndarray):
        contexts = ngrams.ids_to_keys(ids[:-1])
        starts = find_run_starts(contexts)
        context_idx = segment_ids(np.diff(starts, append=len(counts)))
        applied_discounts = discount[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self.keys = context_idx << ID_BITS | ids[-1]
        self.contexts = contexts[starts]
        self.own = np.append((counts - applied_discounts) / totals[context_idx], 0.0)
        self.passed_on = np.append(
            np.add.reduceat(applied_discounts, starts) / totals, 1.0
        )

    def lift(
        self,
        contexts: np.ndarray,
        word_ids: np.ndarray,
        unigrams: np.ndarray,
        lower_order_lift: np.ndarray,
    ) -> np.ndarray:
        """Return each word's conditional probability divided by its unigram probability, given the lower-order lift."""
        context_idx = lookup_sorted(self.contexts, ngrams.ids_to_keys(contexts))
        return (
            self.own[lookup_sorted(self.keys, context_idx << ID_BITS | word_ids)]
            / unigrams
            + self.passed_on[context_idx] * lower_order_lift
        )


class _ModelShard:
    """The unigram, bigram and trigram ``counts`` of one shard, with consistent rare-word ids across all three."""

    def __init__(
        self,
        counts: list[NgramCounts],
        head: np.ndarray,
        unigrams: _UnigramModel,
        discount: list[np.ndarray],
    ):
        (words, continuation_counts), *higher_orders = counts
        self.rare = ngrams.union_rare_hashes(counts)
        self.of_head = head
        self.of_rare = unigrams.of(
            np.append(continuation_counts, 0)[lookup_sorted(words.rare, self.rare)]
        )
        self.orders = [
            _NgramTable(grams.among(self.rare), order_counts, order_discount)
            for (grams, order_counts), order_discount in zip(higher_orders, discount)
        ]

    def _unigrams(self, word_ids: np.ndarray) -> np.ndarray:
        probs = self.of_head.take(word_ids, mode="clip")
        rare_indices = np.flatnonzero(word_ids >= FIRST_RARE_ID)
        probs[rare_indices] = self.of_rare[word_ids[rare_indices] - FIRST_RARE_ID]
        return probs

    def costs(self, trigrams: Grams) -> np.ndarray:
        """Return the cost of the last word's lift plus the middle word's unigram. ``BEGIN`` is scored as ``END``."""
        ids = trigrams.among(self.rare)
        middle, _, last = ids
        last_probs = self._unigrams(last)
        lift = np.ones(len(last))
        for context_length, table in enumerate(self.orders, 1):
            lift = table.lift(ids[:context_length], last, last_probs, lift)
        middle_probs = self._unigrams(np.where(middle == BEGIN, END, middle))
        return -np.rint(np.log(lift) / _COST_UNIT) - np.rint(
            np.log(middle_probs) / _COST_UNIT
        )


def _count_trigrams(vocabulary: Broadcast, batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        trigrams, counts = ngrams.count_ngrams(
            vocabulary.value.trigrams(batch["text"])[0]
        )
        yield ngrams.shard_ngram_counts(
            vocabulary.value.shard(trigrams), trigrams, counts
        )


def _unpack_distinct_ngrams(row: dict, order: int) -> Grams:
    """Unpack the n-grams of an aggregated row, deduplicating those whose count spans several entries."""
    grams, counts = ngrams.unpack_counts(row["packed"], order)
    is_first = np.ones(len(counts), bool)
    is_first[1:] = (grams.ids[:, 1:] != grams.ids[:, :-1]).any(axis=0)
    return Grams(grams.ids.compress(is_first, axis=1), grams.rare)


def _count_bigram_continuations(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Count the distinct words that precede each bigram."""
    for row in records(batches):
        trigrams = _unpack_distinct_ngrams(row, _TRIGRAMS)
        bigrams, counts = ngrams.count_ngrams(Grams(trigrams.ids[::2], trigrams.rare))
        yield ngrams.shard_ngram_counts(vocabulary.value.home(bigrams), bigrams, counts)


def _count_head_continuations(size: int, batches: Batches) -> Batches:
    counts = np.zeros(size, np.int64)
    for row in records(batches):
        last = _unpack_distinct_ngrams(row, _BIGRAMS).ids[-1]
        np.add.at(counts, last[last < FIRST_RARE_ID], 1)
    yield pa.record_batch(
        {"word": np.flatnonzero(counts), "follows": counts[counts > 0]}
    )


def _count_rare_continuations(vocabulary: Broadcast, batches: Batches) -> Batches:
    for row in records(batches):
        bigrams = _unpack_distinct_ngrams(row, _BIGRAMS)
        last = bigrams.ids[-1]
        words, counts = ngrams.count_ngrams(
            Grams(last[last >= FIRST_RARE_ID][None], bigrams.rare)
        )
        yield ngrams.shard_ngram_counts(vocabulary.value.home(words), words, counts)


def _replicate_to_home_shards(vocabulary: Broadcast, batches: Batches) -> Batches:
    for row in records(batches):
        bigrams, counts = ngrams.unpack_counts(row["packed"], _BIGRAMS)
        num_replicas = vocabulary.value.homes_of(bigrams)
        for replica in range(num_replicas.max()):
            indices = np.flatnonzero(num_replicas > replica)
            bigrams = bigrams.take(indices)
            counts = counts[indices]
            num_replicas = num_replicas[indices]
            yield ngrams.shard_ngram_counts(
                vocabulary.value.home(bigrams, replica), bigrams, counts
            )


def _request_unigrams(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Send the hashes of the rare words in each shard's bigrams to those words' home shards for lookup."""
    for row in records(batches):
        rare_hashes = ngrams.unpack_with_rare(row["packed"], _BIGRAMS)[0]
        indices_by_shard = group_indices_by_shard(
            vocabulary.value.home(Grams.of_rare(rare_hashes))
        )
        requests = ngrams.to_packed_batch(
            (shard, rare_hashes[indices].tobytes())
            for shard, indices in indices_by_shard
        )
        yield requests.append_column(
            "sender", pa.array([row["shard"]] * len(requests), pa.int32())
        )


def _serve_unigram_requests(batches: Batches) -> Batches:
    """Look up the requested counts. Only observed words are requested, so each shard starts with its one counts row."""
    for _, rows in ngrams.iter_shard_rows(batches):
        words, counts = ngrams.merge_packed_ngram_counts(
            [next(rows)["packed"]], _UNIGRAMS
        )
        responses = []
        for row in rows:
            rare_hashes = np.frombuffer(row["packed"], np.int64)
            responses.append(
                (
                    row["sender"],
                    ngrams.pack_counts(
                        Grams.of_rare(rare_hashes),
                        counts[lookup_sorted(words.rare, rare_hashes)],
                    ),
                )
            )
        yield ngrams.to_packed_batch(responses)


def _tag_with_kind(counts: DataFrame, kind: int) -> DataFrame:
    return counts.select("shard", "packed", lit(kind).alias("kind"))


def _lookup_rare_unigrams(
    bigrams: DataFrame, rare_counts: DataFrame, vocabulary: Broadcast
) -> DataFrame:
    """For each shard of ``bigrams``, look up its rare words in ``rare_counts``."""
    requests = map_partitions(
        bigrams,
        partial(_request_unigrams, vocabulary),
        f"{PACKED_COUNTS_SCHEMA}, sender int",
    )
    rows = _tag_with_kind(rare_counts, _UNIGRAMS).unionByName(
        requests.withColumn("kind", lit(_QUESTIONS)), allowMissingColumns=True
    )
    partitioned = ngrams.repartition_by_shard(rows.withColumn("copy", lit(0)), "kind")
    return materialize(
        map_partitions(partitioned, _serve_unigram_requests, PACKED_COUNTS_SCHEMA),
        **LARGE_ROW_WRITE_OPTIONS,
    )


def _collect_count_of_counts(counts: DataFrame) -> np.ndarray:
    totals = counts.agg(*[F.sum(col("spectrum")[i]) for i in range(5)]).first()
    return np.array([total or 0 for total in totals])


def _collect_head_counts(
    bigrams: DataFrame, vocabulary: ngrams.Vocabulary
) -> np.ndarray:
    """Collect the continuation count (number of distinct preceding words) of each head word."""
    partial_counts = map_partitions(
        bigrams,
        partial(_count_head_continuations, len(vocabulary)),
        "word bigint, follows bigint",
    )
    totals = (
        partial_counts.groupBy("word").agg(F.sum("follows").alias("follows")).toArrow()
    )
    counts = np.zeros(len(vocabulary), np.int64)
    counts[totals["word"].to_numpy()] = totals["follows"].to_numpy()
    return counts


def _fit_unigrams(
    head_counts: np.ndarray, rare_count_of_counts: np.ndarray, num_bigrams: int
) -> _UnigramModel:
    """Fit the unigram model. The uniform term covers all observed words, the end token and the unknown word."""
    count_of_counts = ngrams.count_of_counts(head_counts) + rare_count_of_counts
    discount = discounts(count_of_counts[:4])
    backoff_mass = (
        count_of_counts @ discount[[1, 2, 3, 3, 3]] / num_bigrams
        if num_bigrams
        else 1.0
    )
    return _UnigramModel(
        discount,
        num_bigrams,
        backoff_mass / (len(head_counts) - 1 + rare_count_of_counts.sum()),
    )


def _build_lookup_requests(vocabulary: Broadcast, batches: Batches) -> Batches:
    """Yield one row of trigrams to look up per slice and shard. Texts are deduplicated within each slice."""
    fields = {
        "shard": pa.int32(),
        "packed": pa.binary(),
        "texts": pa.binary(),
        "trigrams": pa.int64(),
    }
    for batch in slice_text_batches(batches):
        hashes, unique_indices = np.unique(
            batch["text_hash"].to_numpy(), return_index=True
        )
        trigrams, sizes = vocabulary.value.trigrams(batch["text"].take(unique_indices))
        sort_order = (
            np.sort(trigrams.ids[0] << 32 | np.arange(sizes.sum())) & 0xFFFFFFFF
        )
        trigrams = Grams(trigrams.ids.take(sort_order, axis=1), trigrams.rare)
        text_idx = segment_ids(sizes)[sort_order]
        rows = []
        for shard, indices in group_indices_by_shard(vocabulary.value.shard(trigrams)):
            text_mask = np.bincount(text_idx[indices], minlength=len(hashes)) > 0
            text_ranks = np.cumsum(text_mask)
            shard_trigrams = trigrams.take(indices)
            middle, first, last = shard_trigrams.ids
            packed = ngrams.pack_with_rare(
                shard_trigrams.rare,
                middle * text_ranks[-1] + text_ranks[text_idx[indices]] - 1,
                first,
                last,
            )
            rows.append(
                {
                    "shard": shard,
                    "packed": packed,
                    "texts": hashes[text_mask].tobytes(),
                    "trigrams": len(indices),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def _compute_trigram_costs(
    head: np.ndarray,
    unigrams: _UnigramModel,
    discount: list[np.ndarray],
    batches: Batches,
) -> Iterator[list]:
    """Load each shard's counts, which sort first, then stream its lookup requests against them.

    For each request row, yield the text hashes and the total cost and trigram count of each text.
    """
    for _, rows in ngrams.iter_shard_rows(batches):
        counts = {
            kind: ngrams.merge_packed_ngram_counts([], kind)
            for kind in (_UNIGRAMS, _BIGRAMS, _TRIGRAMS)
        }
        for kind, kind_rows in groupby(rows, itemgetter("kind")):
            if kind != _QUESTIONS:
                counts[kind] = ngrams.merge_packed_ngram_counts(
                    (row["packed"] for row in kind_rows), kind
                )
                continue
            shard = _ModelShard(list(counts.values()), head, unigrams, discount)
            counts.clear()
            for row in kind_rows:
                hashes = np.frombuffer(row["texts"], np.int64)
                rare_hashes, keys, first, last = ngrams.unpack_with_rare(
                    row["packed"], 2
                )
                middle, text_idx = np.divmod(keys, len(hashes))
                costs = shard.costs(Grams(np.stack([middle, first, last]), rare_hashes))
                yield [
                    hashes,
                    np.bincount(text_idx, costs).astype(np.int64),
                    np.bincount(text_idx),
                ]


def _aggregate_text_costs(
    head: Broadcast,
    unigrams: _UnigramModel,
    discount: list[np.ndarray],
    tasks: int,
    batches: Batches,
) -> Batches:
    """Pre-aggregate costs per text, split them into 32-bit halves and hash-partition them over ``tasks`` reducers."""
    buffer, num_buffered = [], 0
    for costs in chain(
        _compute_trigram_costs(head.value, unigrams, discount, batches), [None]
    ):
        if buffer and (costs is None or num_buffered > ngrams.WORDS_PER_SHARD):
            hashes, totals, trigram_counts = ngrams.sum_by_key(buffer)
            yield ngrams.shard_key_counts(
                (hashes >> 32) % tasks,
                hashes,
                *np.divmod(totals, 1 << 32),
                trigram_counts,
            )
            buffer, num_buffered = [], 0
        if costs is not None:
            buffer.append(costs)
            num_buffered += len(costs[0])


def _compute_perplexities(batches: Batches) -> Batches:
    """Compute each text's perplexity. Duplicates across slices scale cost and trigram count equally, so they cancel."""
    for _, rows in ngrams.iter_shard_rows(batches):
        hashes, high, low, trigram_counts = ngrams.merge_packed_counts(
            (row["packed"] for row in rows), 3
        )
        # A partial cost may be negative, in which case it is encoded in two's complement.
        high = high.astype(np.int32)
        yield pa.record_batch(
            {
                "text_hash": hashes,
                "perplexity": np.exp(
                    (high * 2.0**32 + low) / trigram_counts * _COST_UNIT
                ),
            }
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model. ``counts`` holds each shard's packed n-gram counts, materialized in the shared directory.

    ``head`` holds the unigram probabilities of the words that have ids in ``vocabulary``.
    """

    vocabulary: Broadcast
    head: Broadcast
    unigrams: _UnigramModel
    discounts: list[np.ndarray]
    counts: DataFrame

    @classmethod
    def fit(
        cls, training_docs: DataFrame, head_words: int = MAX_HEAD_WORDS
    ) -> "KneserNeyModel":
        """Fit the model on every word and trigram in the ``text`` column of ``training_docs``, with A-Z lowercased.

        Up to ``head_words`` frequent words are broadcast and the rest are joined; this does not affect the results.
        An empty corpus gives a uniform distribution.
        """
        sc = training_docs.sparkSession.sparkContext
        texts = repartition_if_single_split(training_docs.select("text"))
        local_vocabulary = ngrams.learn_vocabulary(texts, head_words)
        vocabulary = sc.broadcast(local_vocabulary)

        def compute_counts(
            df: DataFrame, count_fn: Callable[[Broadcast, Batches], Batches], order: int
        ) -> DataFrame:
            return ngrams.aggregate_counts(
                map_partitions(df, partial(count_fn, vocabulary), PACKED_COUNTS_SCHEMA),
                order,
            )

        trigrams = compute_counts(texts, _count_trigrams, _TRIGRAMS)
        bigrams = compute_counts(trigrams, _count_bigram_continuations, _BIGRAMS)
        rare_counts = compute_counts(bigrams, _count_rare_continuations, _UNIGRAMS)
        replicated_bigrams = compute_counts(
            bigrams, _replicate_to_home_shards, _BIGRAMS
        )
        tables = {
            _UNIGRAMS: _lookup_rare_unigrams(
                replicated_bigrams, rare_counts, vocabulary
            ),
            _BIGRAMS: replicated_bigrams,
            _TRIGRAMS: trigrams,
        }
        counts = reduce(
            DataFrame.union,
            [_tag_with_kind(table, kind) for kind, table in tables.items()],
        )
        count_of_counts = [
            _collect_count_of_counts(bigrams),
            _collect_count_of_counts(trigrams),
        ]
        head_counts = _collect_head_counts(bigrams, local_vocabulary)
        unigrams = _fit_unigrams(
            head_counts,
            _collect_count_of_counts(rare_counts),
            int(count_of_counts[0].sum()),
        )
        head = sc.broadcast(unigrams.of(head_counts))
        return cls(
            vocabulary,
            head,
            unigrams,
            [discounts(histogram[:4]) for histogram in count_of_counts],
            counts,
        )

    def _questions(self, texts: DataFrame) -> DataFrame:
        """Build lookup requests. Sorting makes the slices deterministic, so a retried task emits the same rows."""
        return map_partitions(
            texts.sortWithinPartitions("text_hash"),
            partial(_build_lookup_requests, self.vocabulary),
            _LOOKUP_REQUEST_SCHEMA,
        )

    def _busy_shards(self, texts: DataFrame) -> DataFrame:
        """Return the skewed shards (over twice the mean lookup load) and the ``copies`` needed to balance each."""
        sampled_requests = self._questions(texts.sample(_SAMPLE_FRACTION, seed=0))
        load_by_shard = dict(
            sampled_requests.groupBy("shard").sum("trigrams").collect()
        )
        skew_threshold = max(
            2 * sum(load_by_shard.values()) // self.vocabulary.value.shards, 1000
        )
        replicas_by_shard = {
            shard: load // skew_threshold + 1
            for shard, load in load_by_shard.items()
            if load > skew_threshold
        }
        columns = {
            "shard": pa.array(list(replicas_by_shard), pa.int32()),
            "copies": pa.array(list(replicas_by_shard.values()), pa.int32()),
        }
        return texts.sparkSession.createDataFrame(pa.table(columns))

    def _score(self, texts: DataFrame, skewed_shards: DataFrame) -> DataFrame:
        num_replicas = coalesce("copies", lit(1))
        counts = self.counts.join(broadcast(skewed_shards), "shard", "left")
        requests = self._questions(texts).withColumn("kind", lit(_QUESTIONS))
        requests = requests.join(broadcast(skewed_shards), "shard", "left")
        rows = counts.withColumn(
            "copy", explode(sequence(lit(0), num_replicas - 1))
        ).unionByName(
            requests.withColumn("copy", pmod(F.hash("texts"), num_replicas)),
            allowMissingColumns=True,
        )
        rows = ngrams.repartition_by_shard(
            rows.select("shard", "copy", "kind", "packed", "texts"), "kind"
        )
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        score_partition = partial(
            _aggregate_text_costs,
            self.head,
            self.unigrams,
            self.discounts,
            num_partitions,
        )
        partial_costs = ngrams.repartition_by_shard(
            map_partitions(rows, score_partition, PACKED_COUNTS_SCHEMA).withColumn(
                "copy", lit(0)
            )
        )
        return materialize(
            map_partitions(
                partial_costs,
                _compute_perplexities,
                "text_hash bigint, perplexity double",
            )
        )

    def perplexities(self, docs: DataFrame, passes: int = 3) -> DataFrame:
        """Return the per-word ``perplexity`` for each ``text_hash`` (``xxhash64``), counting the end token as a word.

        Texts without words are omitted. The texts are split into ``passes`` subsets that are scored sequentially,
        which reduces the join's peak shuffle space without affecting the results.
        """
        if passes < 1:
            raise ValueError("scoring takes at least one pass")
        texts = repartition_if_single_split(docs.select("text")).withColumn(
            "text_hash", xxhash64("text")
        )
        skewed_shards = self._busy_shards(texts)
        subsets = [texts.filter(pmod("text_hash", passes) == i) for i in range(passes)]
        return reduce(
            DataFrame.union, [self._score(subset, skewed_shards) for subset in subsets]
        )
