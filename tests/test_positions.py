"""Tests that quantiles are exact and computed without ranking the whole table."""

import pytest
from pyspark.sql.functions import col, expr

from cardsieve.operators import ordering


def test_only_values_near_quantiles_are_ranked(spark, monkeypatch):
    original_materialize = ordering.materialize
    row_counts = []
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: row_counts.append(df.count()) or original_materialize(df),
    )
    assert ordering.exact_quantiles(spark.range(1, 100_002), col("id"), [0.8, 0.5]) == [
        80_001,
        50_001,
    ]
    assert sum(row_counts) < 1000


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        ("IF(id < 50, NULL, id DIV 10)", [7, 9]),
        (f"id + {2**60}L", [2**60 + 49, 2**60 + 99]),
        ("lpad(string(id), 2, '0')", ["49", "99"]),
        ("bigint(NULL)", [None, None]),
    ],
)
def test_quantiles_are_exact_for_ties_large_integers_strings_and_nulls(
    spark, value, expected
):
    assert (
        ordering.exact_quantiles(spark.range(100), expr(value), [0.5, 1.0]) == expected
    )
