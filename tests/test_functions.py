import csv
import io
import random
from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit, transform
from pyspark.sql.types import DataType

from cardsieve.functions import display, numbers, parsing, times
from cardsieve.functions.draws import random_uniform
from tests.support import at


def evaluate(spark, column, data_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column).collect()]


def test_money_aggregates_are_exact_and_keep_sub_cent_precision(spark):
    assert evaluate(
        spark, numbers.money_sum("x"), "double", [0.1, 0.2, -0.3, None]
    ) == [0.0]
    assert evaluate(spark, numbers.money_sum("x"), "double", [0.001, 0.002]) == [
        pytest.approx(0.003)
    ]
    assert evaluate(spark, numbers.money_mean("x"), "int", [1, 2, None]) == [1.5]
    assert evaluate(spark, numbers.money_sum("x"), "double", [None]) == [None]


def test_share_is_zero_for_zero_or_null_denominator(spark):
    assert evaluate(spark, numbers.share(lit(1), "x"), "int", [0, None, 4]) == [
        0.0,
        0.0,
        0.25,
    ]


def test_fraction_to_count_avoids_floating_point_error(spark):
    assert evaluate(spark, numbers.fraction_to_count("x", 0.29), "int", [100, 3]) == [
        29,
        0,
    ]
    assert evaluate(
        spark, numbers.fraction_to_count("x", 0.07, round_up=True), "int", [100, 101, 0]
    ) == [7, 8, 0]


def test_percentage_rounds_half_to_even(spark):
    pairs = [
        (numerator, denominator)
        for denominator in (7, 800, 20_000)
        for numerator in range(8)
    ]
    df = spark.createDataFrame([*pairs, (0, 0)], "part bigint, whole bigint")
    expected = [
        float(round(Fraction(100 * numerator, denominator), 2))
        for numerator, denominator in pairs
    ]
    assert [
        row[0] for row in df.select(numbers.percentage("part", "whole")).collect()
    ] == [*expected, 0.0]


def test_random_values_are_uniform_and_uncorrelated_across_salts(spark):
    samples_df = spark.range(20_000).select(
        random_uniform("id", "one").alias("a"), random_uniform("id", "other").alias("b")
    )
    min_value, max_value, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01) and abs(correlation) < 0.03


def test_utc_date_functions_ignore_session_time_zone(shuffling_spark):
    timestamps = [
        at(days=5, microseconds=-1),
        at(days=5),
        at(days=-20_089, microseconds=-1),
    ]
    dates = evaluate(shuffling_spark, times.utc_date("x"), "timestamp", timestamps)
    week_starts = evaluate(
        shuffling_spark, times.utc_week_start("x"), "timestamp", timestamps
    )
    assert dates == [date(2025, 1, 5), date(2025, 1, 6), date(1969, 12, 31)]
    assert week_starts == [date(2024, 12, 30), date(2025, 1, 6), date(1969, 12, 29)]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        ("int", {"7": 7, "-07": -7}, ["1.0", " 1", "1\n", "2147483648", "١"]),
        (
            "double",
            {"-1.50": -1.5, "3": 3.0, "1.0E7": 1e7},
            ["NaN", "Infinity", "1e999", "12,40", "1d", "0x10", ""],
        ),
        (
            "timestamp",
            {
                "2025-03-01T10:00:00": datetime(2025, 3, 1, 10),
                "2025-03-01T10:00:00.1234567Z": datetime(2025, 3, 1, 10, 0, 0, 123456),
            },
            [
                "2025-02-30T10:00:00",
                "2025-03-01",
                "2025-03-01T24:00:00",
                "2025-03-01T10:00:00+01:00",
                "now",
            ],
        ),
        ("boolean", {"true": True, "0": False}, ["perhaps"]),
    ],
)
def test_strict_parsing(shuffling_spark, kind, readable, unreadable):
    parse_expr = parsing.parse_as("x", DataType.fromDDL(kind))
    parsed = evaluate(shuffling_spark, parse_expr, "string", [*readable, *unreadable])
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng, buffer = random.Random(1), io.StringIO()
    records = [
        ["".join(rng.choices('a",\\ é😀', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(500)
    ]
    records.append(['"' * 50_000, "x" * 50_000, "", ","])
    csv.writer(buffer).writerows(records)
    parse_expr = transform(parsing.split_csv_fields("x", 4), parsing.csv_value)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate(spark, parse_expr, "string", buffer.getvalue().splitlines())
        == expected
    )
    assert (
        evaluate(
            spark,
            parse_expr,
            "string",
            ["a,b,c", "a,b,c,d,e", 'a,b,c,"d', 'a,b,"c"c,d'],
        )
        == [None] * 4
    )
    assert evaluate(spark, parse_expr, "string", ['a,The "Best" Cafe,"c",d']) == [
        ["a", 'The "Best" Cafe', "c", "d"]
    ]


def test_money_and_percent_formatting(spark):
    amounts = [1250.5, -3.0, -0.0, 12345678.9, None]
    expected = ["£1250.50", "£-3.00", "£0.00", "£12345678.90", None]
    assert evaluate(spark, display.format_money("x"), "double", amounts) == expected
    assert evaluate(
        spark, display.format_money("x", "$", grouped=True), "double", [1250.5]
    ) == ["$1,250.50"]
    assert evaluate(spark, display.format_percent("x", 1), "double", [0.125]) == [
        "12.5%"
    ]
