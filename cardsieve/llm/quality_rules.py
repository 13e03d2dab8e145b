"""Rule-based quality filtering with data-driven thresholds per language and source.

Text metrics are aggregated into quantile sketches per language and source. Their quartiles define outlier bounds
(Tukey fences), which are joined back to the documents. This avoids applying the symbol ratio of prose to code, or
English word lengths to German.

Words are split on whitespace. Null or empty texts have no words and are rejected. Texts are never truncated. A null
language or source forms a separate group. Bounds are inclusive, and duplicate rows are counted individually. Other
columns are ignored, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    map_from_entries,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cardsieve.cluster import repartition_if_single_split
from cardsieve.llm import sketches
from cardsieve.llm.steps import materialize, anti_join
from cardsieve.llm.words import WHITESPACE_CLASS
from cardsieve.operators.joins import lookup_join

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a group's high outliers in ``measure``, a SQL expression over ``compute_text_metrics`` counts.

    With ``two_sided``, low outliers are rejected too. ``least_spread`` is a floor on the group's interquartile range;
    without it, any nonzero value would be an outlier in a group where the metric is almost always 0.
    """

    name: str
    measure: str
    least_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.5, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.01),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.05),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.1),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.1),
)


@dataclass(frozen=True)
class Policy:
    """Outlier detection settings. Bounds for each of the ``rules`` lie ``reach`` interquartile ranges beyond the quartiles.

    A source with fewer than ``min_docs`` documents in a language falls back to the language-level bounds. Texts with
    fewer than ``min_words`` words or more than ``max_repeat_percent`` repeated words are rejected regardless of group,
    and are excluded when computing the bounds.
    """

    rules: Sequence[QualityRule] = RULES
    reach: float = 3.0
    min_docs: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50

    def base_failed(self) -> Column:
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


def _text_key() -> Column:
    return struct(xxhash64("text").alias("text_hash"), "lang", "source")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row wherever the optimizer moves the expression."""
    return transform(array(value), func)[0]


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams and their positions, sorted so duplicates are adjacent. The hash only speeds up comparisons."""

    def build_trigram(start: Column) -> Column:
        trigram = [words[start + offset] for offset in range(3)]
        return struct(
            xxhash64(*trigram),
            concat_ws(" ", *trigram).alias("words"),
            start.alias("start"),
        )

    return sort_array(
        transform(
            when(size(words) >= 3, sequence(lit(0), size(words) - 3)), build_trigram
        )
    )


def _count_repeated_words(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        return (window.words == get(windows, index - 1).words) | (
            window.words == get(windows, index + 1).words
        )

    covered_positions = transform(
        F.filter(windows, is_repeated),
        lambda window: sequence(window.start, window.start + 2),
    )
    return when(windows.isNull(), 0).otherwise(
        size(array_distinct(flatten(covered_positions)))
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, a ``key`` of text hash, language and source, and the following counts for each text:

    - ``n_words`` and ``word_chars``: words and the code points they contain;
    - ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and uppercase letters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier one;
    - ``n_repeat_words``: words covered by trigrams that occur more than once, including the first occurrence.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    texts_df = repartition_if_single_split(
        docs.select(
            "doc_id", _text_key().alias("key"), coalesce("text", lit("")).alias("text")
        )
    )
    split_columns = {
        "words": array_remove(split(text, f"[{WHITESPACE_CLASS}]+"), ""),
        "lines": F.filter(
            split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CLASS}]")
        ),
    }
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _evaluate_once(
            _evaluate_once(words, _sorted_trigrams), _count_repeated_words
        ),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
    }
    split_df = texts_df.withColumns(split_columns)
    return split_df.select(
        "doc_id",
        "key",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    )


def build_metric_sketches(
    metrics_df: DataFrame, policy: Policy = Policy()
) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``rule``. Save the result to reuse it in later batches."""
    metric_structs = [
        struct(lit(rule.name), expr(rule.measure).cast("double"))
        for rule in policy.rules
    ]
    eligible_df = metrics_df.filter(~policy.base_failed())
    unpivoted_df = eligible_df.select(
        "key.lang", "key.source", inline(array(*metric_structs)).alias("rule", "value")
    )
    return sketches.build_sketch(unpivoted_df, ["lang", "source", "rule"], col("value"))


def fences(sketches_df: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return a ``fences`` map from rule to ``low`` and ``high`` bounds for each language and source ``group``."""

    def compute_quartiles(*group_cols: str) -> DataFrame:
        quartiles_df = sketches.estimate_quantiles(
            sketches.merge(sketches_df, group_cols),
            group_cols,
            {"lower": 0.25, "upper": 0.75},
        )
        return quartiles_df.withColumns(
            {"measure": struct("lang", "rule"), "usual": struct("lower", "upper")}
        )

    def get_rule_field(field: str) -> Column:
        pairs = [
            lit(value)
            for rule in policy.rules
            for value in (rule.name, getattr(rule, field))
        ]
        return create_map(*pairs)[col("rule")]

    language_quartiles = compute_quartiles("lang", "rule").select(
        "measure", col("usual").alias("in_language")
    )
    quartiles = when(col("n") >= policy.min_docs, col("usual")).otherwise(
        col("in_language")
    )
    margin = policy.reach * greatest(
        quartiles["upper"] - quartiles["lower"], get_rule_field("least_spread")
    )
    low = when(get_rule_field("two_sided"), quartiles["lower"] - margin)
    high = quartiles["upper"] + margin
    bounds = struct("rule", struct(low.alias("low"), high.alias("high")))
    group_quartiles = compute_quartiles("lang", "source", "rule").join(
        language_quartiles, "measure"
    )
    return group_quartiles.groupBy(struct("lang", "source").alias("group")).agg(
        map_from_entries(collect_list(bounds)).alias("fences")
    )


def _evaluate_documents(
    docs: DataFrame, policy: Policy, earlier: DataFrame | None
) -> DataFrame:
    def flag_violation(rule: QualityRule) -> Column:
        value = expr(rule.measure)
        bounds = col("fences")[rule.name]
        return when((value < bounds["low"]) | (value > bounds["high"]), rule.name)

    metrics_df = materialize(compute_text_metrics(docs))
    sketches_df = materialize(build_metric_sketches(metrics_df, policy))
    bounds_df = materialize(
        fences(
            sketches_df if earlier is None else sketches_df.unionByName(earlier), policy
        )
    )
    with_bounds_df = lookup_join(
        metrics_df.withColumn("group", struct("key.lang", "key.source")),
        bounds_df,
        "group",
    )
    failure_columns = {
        "base_failed": policy.base_failed(),
        "failed_rules": concat_ws(",", *map(flag_violation, policy.rules)),
    }
    return with_bounds_df.withColumns(failure_columns).withColumn(
        "kept", ~col("base_failed") & (col("failed_rules") == "")
    )


def evaluate_quality_rules(
    docs: DataFrame, policy: Policy = Policy(), earlier: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_rules`` for each row of ``docs``.

    Sketches of ``earlier`` batches, from ``build_metric_sketches``, are merged with those of ``docs``.
    """
    return _evaluate_documents(docs, policy, earlier).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def filter_by_quality_rules(
    docs: DataFrame, policy: Policy = Policy(), earlier: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality_rules``, preserving all columns."""
    return anti_join(
        docs,
        _evaluate_documents(docs, policy, earlier).filter(~col("kept")),
        _text_key(),
    )
