"""Filter documents by perplexity under a Kneser-Ney language model trained on trusted text.

Each language has its own cutoff, a perplexity quantile over its held-out trusted texts, so the fraction of the corpus
that is retained is not fixed. Only languages with too few held-out texts fall back to a quantile over all their
texts. Texts are deduplicated before either quantile is computed.

Texts that are null, empty or contain no words have no perplexity and are rejected. Texts are never truncated.
A null language is treated as a separate language. The cutoff is inclusive, and duplicate rows each get a result.
Without trusted text the model is untrained and every text containing words is kept. Other columns are ignored, and
empty input produces empty output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, when, xxhash64

from cardsieve.functions.draws import random_uniform
from cardsieve.llm import sketches
from cardsieve.llm.kneser_ney import KneserNeyModel
from cardsieve.llm.steps import selective_join, materialize, anti_join
from cardsieve.operators.joins import lookup_join


@dataclass(frozen=True)
class Cutoffs:
    """Settings for per-language cutoffs, taken at the ``trusted_quantile`` of distinct held-out texts.

    With fewer than ``min_held_out`` such texts, the cutoff is at least the ``corpus_quantile`` of all distinct texts
    in the language: a clean text scores above n others with probability 1 / (n + 1), which is under 5% only for n >= 20.

    The ``held_out`` fraction of trusted texts is sampled by content hash, so duplicates land in the same split.
    """

    corpus_quantile: float = 0.85
    trusted_quantile: float = 0.99
    held_out: float = 0.1
    min_held_out: int = 20

    def holds_out(self, text_hash: Column) -> Column:
        return random_uniform(text_hash, "perplexity cutoff") < self.held_out


def get_trusted_ids(labels: DataFrame) -> DataFrame:
    """Return each ``doc_id`` labeled good at least once and never poor or toxic. Null labels are ignored."""
    is_trusted = (F.min("quality") == 1) & (coalesce(F.max("toxic"), lit(0)) == 0)
    return (
        labels.groupBy("doc_id")
        .agg(is_trusted.alias("good"))
        .filter("good")
        .select("doc_id")
    )


def _compute_perplexity_quantile(
    scored_df: DataFrame, output_col: str, quantile: float
) -> DataFrame:
    """Return the count ``n`` of distinct scored texts and their perplexity quantile for each language."""
    distinct_df = scored_df.select("language", "text_hash", "perplexity").distinct()
    return sketches.estimate_quantiles(
        sketches.build_sketch(distinct_df, ["language"], col("perplexity")),
        ["language"],
        {output_col: quantile},
    )


def _compute_language_cutoffs(
    scored_df: DataFrame, trusted_ids: DataFrame, config: Cutoffs
) -> DataFrame:
    held_out_df = lookup_join(
        scored_df.filter(config.holds_out(col("text_hash"))),
        trusted_ids,
        "doc_id",
        "left_semi",
    )
    corpus_quantiles = _compute_perplexity_quantile(
        scored_df, "of_all", config.corpus_quantile
    ).drop("n")
    trusted_quantiles = _compute_perplexity_quantile(
        held_out_df, "of_trusted", config.trusted_quantile
    )
    has_enough_samples = col("n") >= config.min_held_out
    cutoff = when(has_enough_samples, col("of_trusted")).otherwise(
        greatest("of_all", "of_trusted")
    )
    return materialize(
        corpus_quantiles.join(trusted_quantiles, "language", "left").select(
            "language", cutoff.alias("cutoff")
        )
    )


def _evaluate_documents(
    docs: DataFrame, trusted_ids: DataFrame, config: Cutoffs
) -> DataFrame:
    trusted_ids = materialize(trusted_ids.select("doc_id").distinct())
    text_hash = xxhash64("text").alias("text_hash")
    training_df = selective_join(
        docs.select("doc_id", "text").filter(~config.holds_out(text_hash)),
        trusted_ids,
        "doc_id",
    )
    perplexities = KneserNeyModel.fit(training_df).perplexities(docs)
    doc_keys = materialize(
        docs.select("doc_id", text_hash, struct("lang").alias("language"))
    )
    scored_df = materialize(lookup_join(doc_keys, perplexities, "text_hash"))
    with_cutoffs_df = lookup_join(
        scored_df, _compute_language_cutoffs(scored_df, trusted_ids, config), "language"
    )
    return with_cutoffs_df.withColumn(
        "kept", coalesce(col("perplexity") <= col("cutoff"), lit(False))
    )


def evaluate_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, config: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, the language's ``cutoff`` and ``kept`` for each row of ``docs``.

    The model is trained on documents whose ``doc_id`` is in ``trusted_ids``, so those have very low perplexity.
    """
    return _evaluate_documents(docs, trusted_ids, config).select(
        "doc_id", "language.lang", "perplexity", "cutoff", "kept"
    )


def drop_high_perplexity(
    docs: DataFrame, trusted_ids: DataFrame, config: Cutoffs = Cutoffs()
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_perplexity``, preserving all columns."""
    rejected_df = _evaluate_documents(docs, trusted_ids, config).filter(~col("kept"))
    rejected_keys = rejected_df.select(
        struct("text_hash", "language.lang").alias("key")
    )
    return anti_join(
        docs, rejected_keys, struct(xxhash64("text").alias("text_hash"), "lang")
    )
