"""Build a small copy of the standard tables with the edge cases their data contracts allow.

The data includes hot keys, heavy duplication, ties, boundary values and many nulls.
"""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsieve.sources.tables import SCHEMAS

BOUNDARY_AMOUNTS = [50.0, 100.0, 300.0, 500.0, 500.01, 800.0, 900.0, 1000.0, 1000.01]
AMOUNTS = [0.0, -0.0, 0.1, 0.2, -0.3, *BOUNDARY_AMOUNTS, 12345678.91, None]
TEXTS = [
    "",
    " ",
    "NULL",
    'say "hi", ok',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "é",
    "é",
    "～",
    "😀",
    None,
]
SCORES = [0.0, 500.0, 700.0, 800.0, 800.0001, 900.0, 1000.0, float("nan"), None]
INSTANTS = [
    datetime(2025, 1, 6, tzinfo=timezone.utc)
    + timedelta(days=days, microseconds=offset)
    for days in (0, 7, 30, 37, 60, 67, 150)
    for offset in (-1, 0, 1)
]
DATES = [
    date(2025, 4, 29) - timedelta(days)
    for days in (-1, 0, 7, 8, 14, 30, 31, 45, 60, 88, 90, 91)
] + [None]

# Per table: deduplication key columns, edge-case values to inject, and hot values assigned to a third of the rows.
EDGE_CASE_SPECS = {
    "card_transactions": (
        ["transaction_id"],
        {
            "ts": [*INSTANTS, datetime(1969, 12, 31, 23, tzinfo=timezone.utc), None],
            "amount": AMOUNTS,
            "merchant_name": TEXTS,
            "is_fraud": [1, None],
            "mcc": ["0742", "742", None],
        },
        {"card_number": "0000000000000001"},
    ),
    "daily_transactions": (
        ["transaction_id"],
        {
            "amount": AMOUNTS,
            "merchant": TEXTS,
            "transaction_date": DATES,
            "is_fraud": [True, None],
            "customer_id": [None, ""],
            "ts": [*INSTANTS, None],
        },
        {"customer_id": "busy", "card_id": None},
    ),
    "scored_transactions": (
        ["transaction_id", "ts"],
        {"score": SCORES, "amount": AMOUNTS, "is_fraud": [1, 1, None], "ts": INSTANTS},
        {"score": 950.0},
    ),
    "web_transactions": (
        ["transaction_id"],
        {
            "amount": AMOUNTS,
            "channel": TEXTS,
            "country": TEXTS,
            "merchant_id": [101, 2**62 + 1, None],
        },
        {"merchant_id": 202},
    ),
    "case_transactions": (
        [],
        {
            "amount": AMOUNTS,
            "feature1": [0.0, 1.0, 1e4, None],
            "under_review": [True],
            "customer_id": ["busy", None],
        },
        {"feature1": 0.0, "feature2": -0.0, "feature3": 0.0},
    ),
    "label_updates": ([], {"is_fraud": [None, False], "label_day": [30, 45, 90]}, {}),
    "tuning_trials": (
        [],
        {"val_auc": [0.9, float("nan"), None], "num_leaves": [None]},
        {"search_id": 1},
    ),
}


def _make_card_line(
    ts="2025-01-01T10:00:00", amount="1.50", merchant="Shop", label="0"
) -> str:
    return f'7,{ts},{amount},GBP,0742,{merchant},"A, GB",tap,00,0001,01/27,debit,GB,,,mobile,{label},A,"1,2"'


# Synthetic, deliberately malformed input lines.
MALFORMED_LINES = {
    "card_csv": [
        *[
            _make_card_line(merchant=name)
            for name in (
                '""',
                '""""',
                '"a ""b"", c"',
                "NULL",
                " a\\ ",
                '"open',
                "x" * 20_000,
            )
        ],
        *[
            _make_card_line(ts=ts)
            for ts in (
                "2025-02-30T10:00:00",
                "2025-01-01",
                "2025-01-01T10:00:00.5Z",
                "",
            )
        ],
        *[
            _make_card_line(amount=amount)
            for amount in ("NaN", '"12,40"', "Infinity", "1e999", "-0.30", "12", "1d")
        ],
        *[_make_card_line(label=label) for label in ("1.0", "?", "99999999999")],
        _make_card_line() + ",",
        " ",
        "",
    ],
    "score_csv": [
        "a,NaN,1,1,x",
        "b,900,,1,",
        'c,"901.5",2.50,1,2025-01-01T00:00:00',
        "d,950,5,01,x",
        "e,1,2",
        ",,,,",
    ],
    "web_json": [
        '{"transaction_id": "a"} trailing',
        '{"transaction_id": "a"}{"transaction_id": "b"}',
        '{"transaction_id": "a"}, {"transaction_id": "b"}',
        '[{"transaction_id": "a"}]',
        "{'transaction_id': 'a'}",
        '{"transaction_id": "a", "amount": "1.5"}',
        '{"transaction_id": "a", "amount": true}',
        '{"transaction_id": "a", "amount": 3, "fraud": null, "timestamp": "2025-01-01T00:00:00.25Z"}',
        '{"transaction_id": "a", "amount": 1.5e2, "merchant_id": 9223372036854775807, "channel": " é "}',
        '{"transaction_id": "a", "merchant_id": 9223372036854775808}',
        '{"transaction_id": "a", "merchant_id": 1.0}',
        '{"transaction_id": "a", "fraud": 2147483648}',
        '{"transaction_id": "", "timestamp": 17}',
        '{"Transaction_ID": "a"}',
        '{"transaction_id": null}',
        "{}",
        "null",
        " ",
    ],
}


def _inject_edge_cases(rows: list[dict], spec: tuple, rng: random.Random) -> list[dict]:
    key_columns, edge_values, hot_values = spec
    for row in rows:
        row.update(
            {
                name: rng.choice(values)
                for name, values in edge_values.items()
                if rng.random() < 0.3
            }
        )
        if rng.random() < 1 / 3:
            row.update(hot_values)
    if not key_columns:
        return rows
    rows_by_key = {tuple(row[name] for name in key_columns): row for row in rows}
    rows = [rows_by_key[tuple(row[name] for name in key_columns)] for row in rows]
    hot_row = next(
        row
        for row in rows
        if hot_values.items() <= row.items() and row["is_fraud"] and row["amount"]
    )
    rows += [hot_row] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    rng = random.Random(7)
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        if name in EDGE_CASE_SPECS:
            rows = _inject_edge_cases(rows, EDGE_CASE_SPECS[name], rng)
        if name == "feed_lines":
            lines = [
                (feed, line)
                for feed, lines in MALFORMED_LINES.items()
                for line in lines
            ]
            rows += [
                {
                    "line_id": line_id,
                    "feed": feed,
                    "file_name": "broken",
                    "raw_line": line,
                }
                for line_id, (feed, line) in enumerate(lines, 1_000_000)
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
