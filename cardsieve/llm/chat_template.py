"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

Null roles and texts become empty strings. Turns are ordered by turn number (nulls last), with ties broken by role and
text; rows are not deduplicated. Rows with a null ``conv_id`` form one conversation. Texts are never truncated, but
very long conversations are split into chunks at turn boundaries. Extra columns are ignored, and empty input produces
empty output.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.llm.tasks import Batches, map_partitions, records

# Conversations are partitioned into sections of TURNS_PER_SECTION turn numbers, which can be rendered in parallel.
# Within a section, a new chunk begins with the first turn that starts at or after each multiple of CHUNK_CHARS.
TURNS_PER_SECTION = 1 << 10
CHUNK_CHARS = 1 << 20

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``opening``, role, ``header_end``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each marker and
    ``reserved`` string. This prevents marker injection and is reversible. The loss mask covers the texts of the
    ``trained`` roles, plus their closing marker if ``train_closing`` is set.
    """

    opening: str = "<|"
    header_end: str = "|>\n"
    closing: str = "</s>\n"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: Sequence[str] = ("assistant",)
    train_closing: bool = False

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "control strings need two visible characters, and cannot hold a backslash"
            )
        for marker in (self.header_end, self.closing):
            if any(
                marker.startswith(marker[start:]) for start in range(1, len(marker))
            ):
                raise ValueError(
                    f"{marker!r} begins as it ends, so it could run together with the text before it"
                )

    @property
    def controls(self) -> list[str]:
        return [
            control.strip()
            for control in (self.opening, self.header_end, self.closing, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(f"\\Q{control}\\E" for control in self.controls)
        first_chars = "".join(
            sorted({f"\\x{{{ord(control[0]):x}}}" for control in self.controls})
        )
        escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
        return regexp_replace(
            escaped, f"(?s)(?=[{first_chars}])(?={control_pattern})(.)", "$1\\\\"
        )

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPE_PATTERN.sub(r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped ``(role, text)`` of each turn."""
        position = 0
        while position < len(formatted):
            if not formatted.startswith(self.opening, position):
                raise ValueError(f"no turn begins at character {position}")
            role_start = position + len(self.opening)
            role_end = formatted.index(self.header_end, role_start)
            text_start = role_end + len(self.header_end)
            text_end = formatted.index(self.closing, text_start)
            yield self.unescape(formatted[role_start:role_end]), self.unescape(
                formatted[text_start:text_end]
            )
            position = text_end + len(self.closing)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    piece_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, the ``formatted`` text and its ``loss_spans`` (0-based code point offsets, ``end`` exclusive).
    Most conversations produce one row; longer ones produce one row per chunk, with ``piece`` as the sort key.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    section = coalesce(expr(f"turn div {TURNS_PER_SECTION}"), lit(2**63 - 1)).alias(
        "section"
    )
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.header_end)
    )
    partitioned = turns.select("conv_id", section, "turn", role, text).repartition(
        "conv_id", "section"
    )
    partitioned = partitioned.withColumns(
        {"header": header, "body": template.escape(col("text"))}
    )
    rendered = partitioned.withColumn(
        "rendered", concat("header", "body", lit(template.closing))
    )
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "turn", "role", "text"
    )
    turn_end = F.sum(F.length("rendered")).over(
        section_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn("offset", turn_end - F.length("rendered"))
    start = col("offset") + F.length("header")
    length = F.length("body") + (len(template.closing) if template.train_closing else 0)
    span = when(
        col("role").isin(*template.trained),
        struct(start.alias("start"), (start + length).alias("end")),
    )
    chunk_key = struct(
        "section", expr(f"offset div {piece_chars}").alias("number")
    ).alias("piece")
    chunks = with_offsets.groupBy("conv_id", "section", chunk_key).agg(
        sort_array(
            collect_list(struct("offset", "rendered", span.alias("span")))
        ).alias("turns"),
        F.min("offset").alias("origin"),
    )

    def to_chunk_offsets(span: Column) -> Column:
        return struct(
            *[(span[bound] - col("origin")).alias(bound) for bound in ("start", "end")]
        )

    loss_spans = transform(array_compact("turns.span"), to_chunk_offsets).alias(
        "loss_spans"
    )
    return chunks.select(
        "conv_id",
        "piece",
        array_join("turns.rendered", "").alias("formatted"),
        loss_spans,
    )


def _digest_conversation(template: ChatTemplate, chunks: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for chunk in chunks:
        formatted = chunk["formatted"]
        totals["formatted_chars"] += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in chunk["loss_spans"]:
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def _digest_partition(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    conversations = groupby(records(batches), itemgetter("conv_id"))
    for rows in batched(
        (
            {"conv_id": key} | _digest_conversation(template, chunks)
            for key, chunks in conversations
        ),
        4096,
    ):
        yield pa.RecordBatch.from_pylist(list(rows), schema)


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_turns`` and hash it per ``conv_id`` to verify that formatting is lossless.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns``. ``loss_sha256`` hashes the
    ``loss_chars`` unescaped code points in the loss mask. Chunks are hashed incrementally and never concatenated.
    """
    schema = f"conv_id {formatted.schema['conv_id'].dataType.simpleString()}, {_DIGEST_SCHEMA}"
    sorted_chunks = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "piece"
    )
    digest_fn = partial(
        _digest_partition, template, to_arrow_schema(StructType.fromDDL(schema))
    )
    return map_partitions(
        sorted_chunks.select("conv_id", "formatted", "loss_spans"), digest_fn, schema
    )
