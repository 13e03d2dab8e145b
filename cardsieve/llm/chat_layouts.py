"""Normalize chat records from various layouts into canonical turns.

A record's schema fingerprint is a hash of all its nested field paths, such as ``messages[].role``. The first time a
task sees a fingerprint, it selects the layout that matches the most paths and reuses it for all records with that
fingerprint. Mappings are declarative: supporting a new format only requires a new ``Layout``.

Null or missing texts and roles become empty strings. Non-string values are serialized as JSON. Records that are null,
are invalid JSON or match no layout produce no turns, but are counted by ``summarize_layouts``. Records are not
deduplicated, texts are never truncated, extra columns are ignored, and empty input produces empty output.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, struct, to_json

from cardsieve.llm.tasks import make_text_udf

_TURN_TYPE = pa.struct({"turn": pa.int64(), "role": pa.string(), "text": pa.string()})
_MAPPED_SCHEMA = "fingerprint string, layout string, turns array<struct<turn: bigint, role: string, text: string>>"


def get_field_paths(value: object, path: str = "") -> set[str]:
    """Return all nested field paths in a JSON value. List elements share the path segment ``[]``."""
    if isinstance(value, dict):
        children = [
            (f"{path}.{name}" if path else name, child) for name, child in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", child) for child in value] if isinstance(value, list) else []
        )
    return set().union(
        *(
            {child_path} | get_field_paths(child, child_path)
            for child_path, child in children
        )
    )


def fingerprint(paths: set[str]) -> str:
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _values(value: object, path: str) -> list:
    """Return all non-null values at ``path``. An empty path selects ``value`` itself."""
    matches = [value]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            matches = [
                item for items in matches if isinstance(items, list) for item in items
            ]
        else:
            matches = [
                fields.get(segment) for fields in matches if isinstance(fields, dict)
            ]
    return [item for item in matches if item is not None]


def _extract_text(value: object, *paths: str) -> str:
    """Join the values at ``paths`` with blank lines. A path ``a|b`` uses the first alternative that has a value."""
    matches = [
        next(filter(None, (_values(value, alt) for alt in path.split("|"))), [])
        for path in paths
    ]
    parts = [
        v if isinstance(v, str) else json.dumps(v, ensure_ascii=False)
        for values in matches
        for v in values
    ]
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(filter(None, parts)).encode(errors="replace").decode()


@dataclass(frozen=True)
class Say:
    """Rule that emits one turn from the ``text`` paths, with a fixed ``role`` or one read from the path ``role_at``.

    An ``optional`` turn is skipped if its text is empty.
    """

    text: Sequence[str]
    role: str = ""
    role_at: str | None = None
    optional: bool = False

    def turns(self, value: object) -> Iterator[tuple[str, str]]:
        if (text := _extract_text(value, *self.text)) or not self.optional:
            yield (
                self.role
                if self.role_at is None
                else _extract_text(value, self.role_at)
            ), text


@dataclass(frozen=True)
class ForEachRule:
    """Rule that applies the nested ``rules`` to each element at the path ``items``."""

    items: str
    rules: Sequence["Say | Each"]

    def turns(self, value: object) -> Iterator[tuple[str, str]]:
        return (
            turn
            for item in _values(value, self.items)
            for rule in self.rules
            for turn in rule.turns(item)
        )


@dataclass(frozen=True)
class Layout:
    """Mapping to canonical turns for records that contain all the required paths in ``needs``.

    Turns are numbered from 0, or from the integer at the path ``turn_at``. ``roles`` maps roles to canonical names.
    """

    name: str
    needs: Sequence[str]
    rules: Sequence[Say | ForEachRule]
    roles: Mapping[str, str] = field(default_factory=dict)
    turn_at: str | None = None

    def convert(self, record: object) -> list[dict]:
        turns = list(ForEachRule("", self.rules).turns(record))
        first_turn = (
            0
            if self.turn_at is None
            else next(iter(_values(record, self.turn_at)), None)
        )
        is_valid_turn = type(first_turn) is int and -(
            2**63
        ) <= first_turn <= 2**63 - len(turns)
        return [
            {
                "turn": first_turn + index if is_valid_turn else None,
                "role": self.roles.get(role, role),
                "text": text,
            }
            for index, (role, text) in enumerate(turns)
        ]


_SYSTEM_RULE = Say(["system|system_prompt"], "system", optional=True)

LAYOUTS = (
    Layout(
        "turn_rows",
        ["turn", "role", "text"],
        [Say(["text"], role_at="role")],
        turn_at="turn",
    ),
    Layout(
        "messages",
        ["messages", "messages[].role", "messages[].content"],
        [
            _SYSTEM_RULE,
            ForEachRule(
                "messages[]", [Say(["content[].text|content"], role_at="role")]
            ),
        ],
    ),
    Layout(
        "speakers",
        ["conversations", "conversations[].from", "conversations[].value"],
        [
            _SYSTEM_RULE,
            ForEachRule("conversations[]", [Say(["value"], role_at="from")]),
        ],
        roles={"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "message_parts",
        ["contents", "contents[].role", "contents[].parts[].text"],
        [
            _SYSTEM_RULE,
            ForEachRule("contents[]", [Say(["parts[].text"], role_at="role")]),
        ],
        roles={"model": "assistant"},
    ),
    Layout(
        "exchanges",
        ["dialog", "dialog[].user", "dialog[].assistant"],
        [
            _SYSTEM_RULE,
            ForEachRule(
                "dialog[]", [Say(["user"], "user"), Say(["assistant"], "assistant")]
            ),
        ],
    ),
    Layout(
        "instruction_output",
        ["instruction", "output"],
        [
            _SYSTEM_RULE,
            Say(["instruction", "input"], "user"),
            Say(["output"], "assistant"),
        ],
    ),
    Layout(
        "instruction_response",
        ["instruction", "response"],
        [
            _SYSTEM_RULE,
            Say(["instruction", "context"], "user"),
            Say(["response"], "assistant"),
        ],
    ),
    Layout(
        "prompt",
        ["prompt", "completion"],
        [_SYSTEM_RULE, Say(["prompt"], "user"), Say(["completion"], "assistant")],
    ),
    Layout(
        "question",
        ["question", "answer"],
        [_SYSTEM_RULE, Say(["question"], "user"), Say(["answer"], "assistant")],
    ),
)


def _apply_layouts(layouts: Sequence[Layout], records: pa.Array) -> pa.Array:
    cache: dict[str, Layout | None] = {}
    mapped = []
    for raw_json in records.to_pylist():
        try:
            record = json.loads(raw_json or "")
            paths = get_field_paths(record)
        except (ValueError, RecursionError):
            mapped.append({"turns": []})
            continue
        key = fingerprint(paths)
        if key not in cache:
            candidates = [
                layout for layout in layouts if paths.issuperset(layout.needs)
            ]
            cache[key] = max(
                candidates, key=lambda layout: len(layout.needs), default=None
            )
        result = (
            {"layout": cache[key].name, "turns": cache[key].convert(record)}
            if cache[key]
            else {"turns": []}
        )
        mapped.append({"fingerprint": key} | result)
    return pa.array(
        mapped,
        pa.struct(
            {
                "fingerprint": pa.string(),
                "layout": pa.string(),
                "turns": pa.list_(_TURN_TYPE),
            }
        ),
    )


def to_json_records(table: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Serialize each row of a flat or nested table to a JSON ``record``, keyed by ``conv_id``."""
    record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return table.select(col(id_col).alias("conv_id"), record.alias("record"))


def map_records(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` for each JSON ``record``.

    If several layouts match equally well, the first is used.
    """
    mapped = make_text_udf(
        records.sparkSession, partial(_apply_layouts, layouts), _MAPPED_SCHEMA
    )("record")
    return records.select("conv_id", mapped.alias("mapped")).select(
        "conv_id", "mapped.*"
    )


def to_canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with columns ``conv_id``, ``turn``, ``role`` and ``text``."""
    return map_records(records, layouts).select("conv_id", inline("turns"))


def summarize_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``n_records`` and an ``example`` id per ``fingerprint``. A null ``layout`` means no layout matched."""
    aggregations = [count("*").alias("n_records"), F.min("conv_id").alias("example")]
    return (
        map_records(records, layouts)
        .groupBy("fingerprint", "layout")
        .agg(*aggregations)
    )
