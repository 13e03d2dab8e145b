import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from cardsieve.operators import joins, ordering, skew
from cardsieve.operators.history import HistoricalMax, HistoricalSum, with_history
from cardsieve.operators.updates import apply_updates, upsert
from tests.support import (
    assert_same_rows,
    at,
    largest_partition_share,
    get_physical_plan,
    to_tuples,
)


@pytest.fixture(scope="module")
def fixed_spark(spark):
    """Return a session with auto-broadcast joins and AQE disabled so that shuffle skew is observable."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_duplicate_rows_of_hot_key(fixed_spark, hot_key):
    df = fixed_spark.range(0, 20_000, 1, 32).selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS key"
    )
    lookup_df = fixed_spark.range(10_000).selectExpr(
        "int(id) AS key", "id * 2 AS value"
    )
    joined_df = joins.lookup_join(df, lookup_df, "key")
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert (
        largest_partition_share(joined_df)
        < 0.25
        < 0.5
        < largest_partition_share(df.join(lookup_df, "key", "left"))
    )


def test_lookup_join_distributes_hot_key_from_single_partition(fixed_spark):
    df = fixed_spark.range(0, 20_000, 1, 1).selectExpr(
        "id AS transaction_id", "greatest(id, 10000) AS key"
    )
    joined_df = joins.lookup_join(
        df,
        fixed_spark.range(20_000).selectExpr("id AS key", "id AS value"),
        "key",
        "inner",
    )
    assert largest_partition_share(joined_df) < 0.25


def test_hot_key_threshold_depends_on_shuffle_partition_count(spark):
    session = spark.newSession()
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 200 = 1 THEN -2 ELSE id END AS key"
    )
    df = session.range(0, 2_000_000, 1, 100).selectExpr(key_expr)
    for num_partitions, expected in ((8, [(-1,)]), (1000, [(-1,), (-2,)])):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        assert_same_rows(
            df.filter(skew.hot_key_condition(df, "key")).distinct(), expected
        )


def test_salted_lookup_join_partitioning_is_deterministic(fixed_spark):
    df = fixed_spark.range(0, 20_000, 1, 32).selectExpr(
        "IF(id % 2 = 0, 7, id) AS key", "id"
    )
    joined_df = joins.lookup_join(df, fixed_spark.range(10_000).toDF("key"), "key")
    first_run_df, second_run_df = (
        joined_df.select("id", spark_partition_id()) for _ in range(2)
    )
    assert "_salt" in get_physical_plan(joined_df)
    assert_same_rows(first_run_df, second_run_df)
    assert (
        joined_df._jdf.queryExecution().toRdd().outputDeterministicLevel().toString()
        != "INDETERMINATE"
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(shuffling_spark, how):
    df = shuffling_spark.range(300).selectExpr(
        "id % 3 AS a", "nullif(string(id % 7), '0') AS b"
    )
    lookup_df = df.distinct().filter("a > 0").withColumn("value", lit(1))
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["a", "b"], how),
        df.join(lookup_df, ["a", "b"], how),
    )


def test_lookup_join_broadcasts_only_small_tables(spark):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(spark.range(10), spark.range(10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(spark.range(10), spark.range(10**9), "id")
    )


def test_prefilter_is_skipped_above_broadcast_key_limit(shuffling_spark):
    df = shuffling_spark.range(-5, 5)
    assert joins.prefilter_by_keys(df, shuffling_spark.range(2), "id").count() == 2
    assert (
        joins.prefilter_by_keys(
            df, shuffling_spark.range(joins.MAX_BROADCAST_KEYS + 1), "id"
        )
        is df
    )


def test_merged_features_do_not_depend_on_table_order(spark):
    feature_dfs = [
        spark.createDataFrame([(1, 10), (2, None)], "id int, a int"),
        spark.createDataFrame([(2, "x"), (3, "y")], "id int, b string"),
        spark.createDataFrame([], "id int, c double"),
    ]
    for permuted_dfs in list(permutations(feature_dfs))[::3]:
        merged_df = joins.merge_features(permuted_dfs, "id").select("id", "a", "b", "c")
        assert_same_rows(
            merged_df, [(1, 10, None, None), (2, None, "x", None), (3, None, "y", None)]
        )


@pytest.mark.parametrize(
    ("rows", "schema", "complaint"),
    [
        ([(1, 1), (1, 2)], "id int, b int", "keys"),
        ([(None, 1)], "id int, b int", "keys"),
        ([], "id int, A int", "names"),
    ],
)
def test_merge_features_rejects_invalid_tables(spark, rows, schema, complaint):
    valid_df = spark.createDataFrame([(1, 1)], "id int, a int")
    with pytest.raises(ValueError, match=complaint):
        joins.merge_features([valid_df, spark.createDataFrame(rows, schema)], "id")


def test_apply_updates_only_overwrites_matches_while_upsert_also_inserts(spark):
    target_df = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 1), (3, 1), (4, 0)], "id int, label int"
    )
    updates_df = spark.createDataFrame(
        [(1, 1), (2, 0), (3, None), (9, 1)], "id int, label int"
    )
    assert_same_rows(
        apply_updates(target_df, updates_df, "id"),
        [(1, 1), (2, 0), (3, None), (3, None), (4, 0)],
    )
    merged_df = upsert(
        target_df.distinct(), updates_df.filter("id > 2"), "id", "outcome"
    )
    assert_same_rows(
        merged_df.filter("id > 2"),
        [(3, None, "updated"), (4, 0, "kept"), (9, 1, "inserted")],
    )


def test_running_totals_balance_partitions_for_skewed_values(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(20_000).selectExpr(
        "IF(id % 10 = 0, id * 1000, 5 + id / 1e9) AS value"
    )
    totals_df = ordering.running_totals(df, "value", {"rows": count("*")})
    assert [
        rows_before for _, _, rows_before, _ in sorted(to_tuples(totals_df))
    ] == list(range(20_000))
    assert largest_partition_share(totals_df.filter("rows_before >= 0")) < 0.12
    assert "Broadcast" not in get_physical_plan(totals_df)


def test_running_totals_match_brute_force(shuffling_spark):
    rng = random.Random(2)
    choices = [
        ("a", "a", "b", None),
        ("", "x", "é", "～", "😀"),
        (-1.5, 0.0, 2.0, float("inf")),
        range(-3, 9),
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    df = shuffling_spark.createDataFrame(
        rows, "part string, text string, number double, value int"
    )

    def sum_where(partition_key, predicate):
        return sum(
            row[3] for row in rows if row[0] == partition_key and predicate(row[1:3])
        )

    expected = [
        (
            partition_key,
            *sort_key,
            sum_where(partition_key, sort_key.__eq__),
            sum_where(partition_key, sort_key.__gt__),
            sum_where(partition_key, bool),
        )
        for partition_key, sort_key in {(row[0], row[1:3]) for row in rows}
    ]
    assert_same_rows(
        ordering.running_totals(
            df, ["text", "number"], {"sum": F.sum("value")}, "part"
        ),
        expected,
    )
    assert ordering.running_totals(
        df.limit(0), "text", {"sum": F.sum("value")}
    ).isEmpty()


@pytest.mark.parametrize(
    ("hot_weight", "copies", "operators"),
    [(0, 0, set()), (400, 0, {"Union"}), (400, 500, {"Union", "Join"})],
    ids=["ordinary keys", "hot key", "flooded instant"],
)
def test_with_history_matches_brute_force(
    shuffling_spark, monkeypatch, hot_weight, copies, operators
):
    monkeypatch.setattr(skew, "THINNING", 1.0)
    rng = random.Random(3)

    def generate_timestamp():
        return at(
            days=rng.choice([-20_090, -20_088, *range(12)]),
            hours=rng.randrange(0, 24, 2),
            microseconds=rng.randrange(-1, 2),
        )

    keys = ["hot"] * hot_weight + [f"card {i}" for i in range(150)]
    rows = [
        (rng.choice(keys), generate_timestamp(), rng.choice([None, *range(-9, 999)]))
        for _ in range(900)
    ]
    rows += [("hot", at(days=5), 1)] * copies
    df = shuffling_spark.createDataFrame(rows, "card string, ts timestamp, value int")
    aggregations = {
        "three_days": HistoricalSum("value", 3),
        "before": HistoricalSum("value", include_now=False),
        "peak_before": HistoricalMax("value", include_now=False),
        "peak": HistoricalMax("value"),
    }

    def compute_expected(card, current_ts):
        history = [
            (ts, value)
            for row_card, ts, value in rows
            if row_card == card and ts <= current_ts and value is not None
        ]
        prior_values = [value for ts, value in history if ts < current_ts]
        three_day_sum = sum(
            value for ts, value in history if (ts - current_ts).days >= -3
        )
        return (
            three_day_sum,
            sum(prior_values),
            max(prior_values, default=None),
            max((value for _, value in history), default=None),
        )

    expected = {row[:2]: compute_expected(*row[:2]) for row in set(rows)}
    result_df = with_history(df, "card", "ts", aggregations)
    assert {
        name for name in ("Union", "Join") if name in get_physical_plan(result_df)
    } == operators
    assert_same_rows(result_df, [row + expected[row[:2]] for row in rows])


@pytest.mark.parametrize(
    "micros",
    ["id * 1000000000", "id", "0", "id % 999 * 86400000000"],
    ids=["all year", "in one burst", "at one instant", "every midnight"],
)
def test_with_history_distributes_hot_key_across_partitions(fixed_spark, micros):
    columns = ["id % 2 * id AS card", f"timestamp_micros({micros}) AS ts", "1 AS one"]
    df = fixed_spark.range(0, 40_000, 1, 32).selectExpr(*columns)
    result_df = with_history(df, "card", "ts", {"so_far": HistoricalSum("one")})
    assert largest_partition_share(result_df.filter("so_far > 0")) < 0.3


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "Partial" in get_physical_plan(ordering.last_n_per_key(df, "key", "id", 2))
    assert_same_rows(
        ordering.last_n_per_key(df, "key", "id", 2),
        [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)],
    )
    assert "TakeOrdered" in get_physical_plan(ordering.newest(df, 3, "id"))
    sum_df = ordering.newest(df, 3, "id").selectExpr("key + 1 AS k").groupBy().sum()
    assert "rangepartitioning" not in get_physical_plan(sum_df)
