"""Line deduplication: a long line shared by many documents is kept in only one of them.

Texts are split on line feeds. Lines are trimmed, lowercased (A-Z only) and compared by a 128-bit hash. The document
that owns a line keeps all of its occurrences of that line.

A null or empty text is treated as one empty line, and long texts are never truncated. Rows with the same ``doc_id``
count as one document, as do all rows with a null id, which sorts below any other id. Other columns are ignored, and
empty input gives an empty result.
"""

import string
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    lower,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    unhex,
    when,
)

from cardsieve.cluster import get_shared_dir, repartition_if_single_split
from cardsieve.llm.line_runs import LineIndex
from cardsieve.llm.steps import (
    to_keyed_rows,
    merge_join,
    row_key,
    row_text,
    materialize,
    replace_text,
)
from cardsieve.llm.words import WHITESPACE
from cardsieve.operators.joins import lookup_join


@dataclass(frozen=True)
class Boilerplate:
    """Boilerplate thresholds: at least ``min_chars`` code points after trimming, in at least ``min_docs`` documents."""

    min_chars: int = 40
    min_docs: int = 5


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, rule: Boilerplate) -> DataFrame:
    """Return the document ``key``, line ``number`` and ``line_hash`` of each line that meets the minimum length."""
    lines = repartition_if_single_split(docs.select("doc_id", "text")).select(
        row_key(), "text"
    )
    lines = lines.select(
        "key", posexplode(_split_lines(col("text"))).alias("number", "line")
    )
    line = col("line")
    trimmed = lines.withColumn(
        "line", btrim(line, lit(WHITESPACE.decode()))
    ).withColumn("chars", length(line))
    # lower() is much faster, but it also changes letters outside A-Z, so it is only used on ASCII lines.
    ascii_lowered = translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowered = when(octet_length(line) == col("chars"), lower(line)).otherwise(
        ascii_lowered
    )
    long_lines = trimmed.filter(col("chars") >= rule.min_chars)
    return materialize(
        long_lines.select("key", "number", unhex(md5(lowered)).alias("line_hash"))
    )


def _strip_boilerplate(
    docs: DataFrame, lines: DataFrame, line_index: LineIndex, rule: Boilerplate
) -> DataFrame:
    boilerplate = materialize(
        line_index.totals().filter(col("n_docs") >= rule.min_docs).drop("n_docs")
    )
    dropped_lines = lookup_join(lines, boilerplate, "line_hash", "inner").filter(
        ~col("owner").eqNullSafe(col("key.doc_id"))
    )
    dropped_by_doc = materialize(
        dropped_lines.groupBy("key").agg(collect_set("number").alias("lost"))
    )
    doc_lines = col("lines")
    retained_lines = transform(
        array_except(sequence(lit(0), size(doc_lines) - 1), "lost"),
        lambda i: doc_lines[i],
    )
    is_unchanged = isnull("lost")
    return (
        merge_join(to_keyed_rows(docs), dropped_by_doc, "key", "left")
        .withColumn("lines", _split_lines(row_text()))
        .select(
            "row",
            size(doc_lines).cast("bigint").alias("n_lines"),
            when(is_unchanged, 0)
            .otherwise(size("lost"))
            .cast("bigint")
            .alias("n_dropped"),
            when(is_unchanged, row_text())
            .otherwise(array_join(retained_lines, "\n"))
            .alias("text"),
        )
    )


def _backfill_and_strip(
    docs: DataFrame, rule: Boilerplate, batches: int, line_index: LineIndex | None
) -> DataFrame:
    """Index ``docs`` and strip boilerplate. Id ranges are indexed highest first, so a line's owner is its maximum id."""
    if batches < 1:
        raise ValueError("there must be a batch")
    spark = docs.sparkSession
    doc_id = col("key.doc_id")
    line_index = line_index or LineIndex(
        spark, f"{get_shared_dir(spark)}/lines-{uuid.uuid4().hex}"
    )
    lines = _hash_lines(docs, rule)
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = sorted(
        set(lines.select(percentile_approx(doc_id, quantiles)).first()[0] or [])
    )[:-1]
    batch_offset = sum(
        (when(doc_id > boundary, 0).otherwise(1) for boundary in boundaries), lit(0)
    )
    first_batch_id = len(line_index.journal)
    for i in range(len(boundaries) + 1):
        line_index.add(
            lines.filter(batch_offset == i).select(doc_id, "line_hash"),
            first_batch_id + i,
        )
    return _strip_boilerplate(docs, lines, line_index, rule)


def build_boilerplate_report(
    docs: DataFrame, rule: Boilerplate = Boilerplate(), batches: int = 4
) -> DataFrame:
    """Return ``doc_id``, the line counts ``n_lines`` and ``n_dropped``, and the remaining ``text`` for each input row."""
    stripped = _backfill_and_strip(docs.select("doc_id", "text"), rule, batches, None)
    return stripped.select("row.doc_id", "n_lines", "n_dropped", "text")


def drop_boilerplate(
    docs: DataFrame,
    rule: Boilerplate = Boilerplate(),
    batches: int = 4,
    line_index: LineIndex | None = None,
) -> DataFrame:
    """Return all rows and columns of ``docs``, keeping each boilerplate line only in the highest ``doc_id`` with it.

    ``batches`` sets the number of indexing batches and does not affect the result. Pass ``line_index`` to reuse the
    index with ``ingest_batch``; lines that are already indexed keep their existing owners.
    """
    return replace_text(docs, _backfill_and_strip(docs, rule, batches, line_index))


def ingest_batch(
    docs: DataFrame,
    line_index: LineIndex,
    batch_id: int,
    rule: Boilerplate = Boilerplate(),
) -> DataFrame:
    """Add new documents to ``line_index`` and return them with all currently known boilerplate removed.

    Earlier documents are not reprocessed, so they keep lines that only become boilerplate with this batch. Retrying
    the latest batch after a failure is idempotent.
    """
    lines = _hash_lines(docs, rule)
    line_index.add(lines.select("key.doc_id", "line_hash"), batch_id)
    return replace_text(docs, _strip_boilerplate(docs, lines, line_index, rule))
