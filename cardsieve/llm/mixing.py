"""Mix data sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a tree of domains, languages and sources. Siblings split their parent's budget
by weight. A node's shortfall is redistributed to its siblings first, and only propagates up a level once they are
all at capacity. Each leaf then samples its documents in epochs, each with a seeded order, until its budget is met.

Documents with no tokens, such as null or empty ones, are never sampled. Documents are never truncated, so a leaf may
exceed its budget by less than one document. Rows with the same id and text get the same sort key and are included
or excluded together. A null language or source is treated as a regular node. Other columns pass through unchanged,
and empty input produces empty output.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from cardsieve.cluster import repartition_if_single_split
from cardsieve.functions.columns import all_of
from cardsieve.llm.steps import row_key, materialize
from cardsieve.llm.words import WHITESPACE_CLASS
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ordering import running_totals

LEVELS = ("domain", "lang", "source")
WILDCARD = "*"


@dataclass(frozen=True)
class Recipe:
    """Target weights and token budget for a data mixture.

    ``domains`` maps sources to domains; unmapped sources fall back to ``other_domain``. ``weights`` maps a node's
    path, such as ``("web",)``, ``("web", "en")`` or ``(WILDCARD, WILDCARD, "forum")``, to its weight relative to its
    siblings. The matching path with the fewest wildcards takes precedence, unmatched nodes default to 1, and a weight
    of 0 excludes the node's entire subtree.

    The budget is ``total_tokens`` if set, otherwise ``corpus_share`` times the corpus token count. No document is
    sampled more than ``max_epochs`` times, even if that leaves the budget unmet. ``tokens`` is a SQL expression for
    a document's token count and defaults to its word count.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    other_domain: str = "other"
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 42
    tokens: str | None = None

    def __post_init__(self):
        amounts = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if (
            not all(isfinite(amount) and amount >= 0 for amount in amounts)
            or self.max_epochs < 1
        ):
            raise ValueError(
                "weights and budgets must not be negative, and there must be an epoch"
            )
        if not all(
            isinstance(path, tuple) and 1 <= len(path) <= len(LEVELS)
            for path in self.weights
        ):
            raise ValueError(f"weights are given by tuples that follow {LEVELS}")

    def domain(self) -> Column:
        pairs = [lit(name) for pair in self.domains.items() for name in pair]
        mapped_domain = create_map(*pairs).cast("map<string, string>")[col("source")]
        return coalesce(mapped_domain, lit(self.other_domain))

    def weight(self, depth: int) -> Column:
        """Return the weight of a node identified by the first ``depth`` columns of ``LEVELS``."""
        weight = lit(1.0)
        paths = [path for path in self.weights if len(path) == depth]
        for path in sorted(paths, key=lambda path: -path.count(WILDCARD)):
            matches = all_of(
                col(level).eqNullSafe(name)
                for level, name in zip(LEVELS, path)
                if name != WILDCARD
            )
            weight = when(matches, float(self.weights[path])).otherwise(weight)
        return weight

    def size(self) -> Column:
        token_count = (
            regexp_count("text", lit(f"[^{WHITESPACE_CLASS}]+"))
            if self.tokens is None
            else expr(self.tokens)
        )
        return greatest(token_count.cast("bigint"), lit(0))

    def place(self, epoch_col: str) -> Column:
        """Return a document's sort key within an epoch, as a seeded hash of the epoch and ``key`` columns."""
        return xxhash64(lit(self.seed), epoch_col, "key")


def _path(depth: int) -> Column:
    return struct(lit(0).alias("root"), *LEVELS[:depth])


def _allocate_by_weight(children: DataFrame) -> DataFrame:
    """Split the ``available`` budget of each ``parent`` among its children by weight, capped at their capacity.

    Uses water-filling. With children sorted by capacity / weight, each position yields a lower bound on the water
    level, and the maximum is the exact level. Shares are rounded to whole tokens by the largest remainder method.
    """
    siblings = Window.partitionBy("parent")
    capacity = col("capacity")
    weight = col("weight")
    asc_window = siblings.orderBy(capacity / weight, "path")
    preceding_capacity = (
        F.sum(capacity).over(asc_window.rowsBetween(Window.unboundedPreceding, 0))
        - capacity
    )
    desc_window = siblings.orderBy((capacity / weight).desc(), desc("path"))
    level = (col("available") - preceding_capacity) / F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    shares = children.withColumn("level", level)
    shares = shares.withColumn(
        "share", least(capacity, F.max("level").over(siblings) * weight)
    )
    floor_share = floor("share")
    remainder_rank = row_number().over(
        siblings.orderBy(floor_share >= capacity, floor_share - col("share"), "path")
    )
    extra_token = (
        remainder_rank <= col("available") - F.sum(floor_share).over(siblings)
    ).cast("bigint")
    return shares.select("path", (floor_share + extra_token).alias("budget"))


def _allocate_budgets(token_counts: DataFrame, config: Recipe) -> DataFrame:
    depths = range(1, len(LEVELS) + 1)
    leaf_totals = (
        token_counts.groupBy("leaf")
        .agg(F.sum("n_tokens").alias("supply"))
        .select("leaf", "leaf.*", "supply")
    )
    is_included = all_of(config.weight(depth) > 0 for depth in depths)
    capacity = when(is_included, col("supply") * config.max_epochs).otherwise(0)
    leaves = materialize(
        leaf_totals.withColumn("domain", config.domain()).withColumn(
            "capacity", capacity
        )
    )
    target_tokens = (
        floor(F.sum("supply") * config.corpus_share)
        if config.total_tokens is None
        else config.total_tokens
    )
    root_budget = (
        leaves.select(least(lit(target_tokens), F.sum("capacity"))).first()[0] or 0
    )
    budgets = None
    for depth in depths:
        nodes = (
            leaves.filter("capacity > 0")
            .groupBy(*LEVELS[:depth])
            .agg(F.sum("capacity").alias("capacity"))
        )
        children = nodes.withColumns(
            {
                "parent": _path(depth - 1),
                "path": _path(depth),
                "weight": config.weight(depth),
            }
        )
        if budgets is None:
            budgets = _allocate_by_weight(
                children.withColumn("available", lit(root_budget))
            )
        else:
            budgets = _allocate_by_weight(
                children.join(budgets.toDF("parent", "available"), "parent")
            )
    leaf_budgets = leaves.withColumn("path", _path(len(LEVELS))).join(
        budgets, "path", "left"
    )
    return leaf_budgets.select(
        "leaf", *LEVELS, "supply", coalesce("budget", lit(0)).alias("budget")
    )


def _with_token_counts(docs: DataFrame, config: Recipe) -> DataFrame:
    leaf = struct("lang", "source").alias("leaf")
    row = struct("*").alias("row")
    return repartition_if_single_split(docs).select(
        leaf, row_key(), config.size().alias("n_tokens"), row
    )


def compute_leaf_budgets(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return the token count (``supply``) and allocated ``budget`` per ``domain``, ``lang`` and ``source``."""
    return _allocate_budgets(_with_token_counts(docs, config), config).drop("leaf")


def _schedule_epochs(docs: DataFrame, config: Recipe) -> DataFrame:
    """Schedule each leaf as full epochs plus a sort key cutoff for one partial epoch, to avoid sorting the texts."""
    rows = _with_token_counts(docs, config)
    token_counts = materialize(rows.drop("row"))
    epoch_cols = {
        "epochs": expr("budget div supply"),
        "rest": col("budget") % col("supply"),
    }
    plans = materialize(
        _allocate_budgets(token_counts, config)
        .filter("budget > 0")
        .withColumns(epoch_cols)
        .select("leaf", "domain", *epoch_cols)
    )
    partial_epoch = lookup_join(
        token_counts, plans.filter("rest > 0"), "leaf", "inner"
    ).withColumn("place", config.place("epochs"))
    totals = running_totals(
        partial_epoch, "place", {"tokens": F.sum("n_tokens")}, by=["leaf", "rest"]
    )
    cutoffs = (
        totals.filter("tokens_before < rest")
        .groupBy("leaf")
        .agg(F.max("place").alias("last_place"))
    )
    planned_rows = lookup_join(
        rows,
        materialize(plans.join(cutoffs, "leaf", "left")),
        "leaf",
        "inner",
        key_source=token_counts,
    )
    in_partial_epoch = coalesce(config.place("epochs") <= col("last_place"), lit(False))
    num_epochs = col("epochs") + in_partial_epoch.cast("bigint")
    epoch_ids = when(
        (num_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0).cast("bigint"), num_epochs - 1),
    )
    return planned_rows.withColumn("epoch", explode(epoch_ids))


def build_mixture_schedule(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return one row for each time a document is sampled, without its text.

    The columns are ``doc_id``, ``domain``, ``lang``, ``source``, ``n_tokens``, ``epoch`` (zero-based) and
    ``place`` (the sort key within the epoch).
    """
    sort_key = config.place("epoch").alias("place")
    return _schedule_epochs(docs, config).select(
        "key.doc_id", "domain", "leaf.*", "n_tokens", "epoch", sort_key
    )


def sample_mixture(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return the sampled rows of ``docs`` with all columns, once per occurrence in ``build_mixture_schedule``."""
    return _schedule_epochs(docs, config).select("row.*")
