"""Tests for text formats, catalog tables, versioned tables and the feature store."""

from datetime import date
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from cardsieve import cluster
from cardsieve.sources import catalog, text, versioned
from cardsieve.sources.journal import Journal
from cardsieve.sources.partitioned import overwrite_date_partitions
from cardsieve.sources.tables import read_source
from tests.awkward_tables import TEXTS
from tests.support import assert_same_rows, at, to_tuples


def make_labelled_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id int, label int")


def inject_failure(df):
    """Return a DataFrame that raises an error when the row with id 2 is evaluated."""
    return df.withColumn(
        "label", expr("IF(id = 2, int(raise_error('interrupted')), label)")
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(session)


def test_csv_and_jsonl_round_trip(shuffling_spark, tmp_path):
    values = [*TEXTS, "\r", "#", "﻿", '""', "text"]
    rows = [
        (value, at(microseconds=n), date(2025, 1, n + 1), n / 3, n % 2 == 0, value)
        for n, value in enumerate(values)
    ]
    schema = (
        "text string, ts timestamp, day date, number double, flag boolean, last string"
    )
    df = shuffling_spark.createDataFrame([*rows, (None,) * 6], schema)
    text.write_csv(df, f"{tmp_path}/csv")
    text.write_jsonl(df, f"{tmp_path}/json", keys={"ts": "timestamp"})
    assert_same_rows(text.read_csv(shuffling_spark, f"{tmp_path}/csv", schema), df)
    assert_same_rows(
        text.read_jsonl(
            shuffling_spark, f"{tmp_path}/json", df.schema, {"ts": "timestamp"}
        ),
        df,
    )
    written = "".join(path.read_text() for path in tmp_path.glob("json/*.json"))
    assert '"timestamp":"2025-01-01T00:00:00.000001Z"' in written


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_source_preserves_leading_zeros(spark, tmp_path, line_end):
    lines = [
        "mcc,timestamp,fraud,amount",
        "0742,2025-01-01T00:00:00,1,1.5",
        "5411,2025-01-02T00:00:00Z,0,2",
        "",
    ]
    (tmp_path / "payments.csv").write_bytes(line_end.join(lines).encode())
    expected = [("0742", at(), 1, 1.5), ("5411", at(days=1), 0, 2.0)]
    for layout, label_type in (
        (None, "bigint"),
        ("card_transactions", "int"),
        ("daily_transactions", "boolean"),
    ):
        df = read_source(spark, f"csv:{tmp_path}", layout)
        assert to_tuples(df) == expected
        assert df.dtypes[2] == ("is_fraud" if layout else "fraud", label_type)


def test_write_parquet_rejects_writes_that_would_lose_data(spark, tmp_path):
    output_dir = tmp_path / "with blank"
    stored_df = text.write_parquet(spark.range(3), str(output_dir))
    with pytest.raises(ValueError, match="read from it"):
        text.write_parquet(stored_df.where("id > 0"), str(output_dir), "overwrite")
    assert stored_df.count() == 3
    (output_dir / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="belongs to a stream"):
        text.write_parquet(spark.range(3), str(output_dir), "append")


def test_append_to_catalog_table(spark, workspace):
    name = workspace.catalog_name("landed")
    schema = make_labelled_df(spark).schema
    catalog.create_empty_table(spark, name, schema, workspace.path("first"))
    catalog.append_records(spark, [(1, 0), {"id": 1, "label": 0}], name)
    catalog.append_records(spark, pd.DataFrame({"id": [2], "label": [1]}), name)
    catalog.append_to_table(make_labelled_df(spark, (3, 1)).select("label", "id"), name)
    for columns in (["id"], ["id", "string(label) AS label"], ["*", "1 AS extra"]):
        with pytest.raises(ValueError, match="does not match"):
            catalog.append_to_table(
                make_labelled_df(spark, (4, 1)).selectExpr(*columns), name
            )
    assert_same_rows(
        read_source(spark, f"table:{name}"), [(1, 0), (1, 0), (2, 1), (3, 1)]
    )

    catalog.create_empty_table(spark, name, schema, workspace.path("second"))
    assert (
        spark.table(name).count(),
        spark.read.parquet(workspace.path("first")).count(),
    ) == (0, 4)


def test_register_table_does_not_replace_managed_table(spark, workspace):
    name = workspace.catalog_name("managed")
    spark.range(2).write.saveAsTable(name)
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, name, workspace.path("elsewhere"), make_labelled_df(spark).schema
        )
    assert spark.table(name).count() == 2


def test_select_where_filters_rows_and_registers_view(spark):
    assert to_tuples(catalog.select_where(spark.range(5), "numbers", "id > 3")) == [
        (4,)
    ]
    assert spark.sql("SELECT count(*) FROM numbers").first()[0] == 5


def test_overwrite_date_partitions_preserves_other_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    df = spark.createDataFrame([(day1, 1), (day2, 1), (day3, 1)], "day date, value int")
    overwrite_date_partitions(df, str(tmp_path), "day", [day1, day2, day3])
    rerun_df = spark.createDataFrame([(day2, 2)], df.schema)
    assert_same_rows(
        overwrite_date_partitions(rerun_df, str(tmp_path), "day", [day2, day3]),
        [(day1, 1), (day2, 2)],
    )
    with pytest.raises(SparkRuntimeException, match="not to be replaced"):
        overwrite_date_partitions(df, str(tmp_path), "day", [day1])
    assert_same_rows(
        overwrite_date_partitions(rerun_df.limit(0), str(tmp_path), "day", [day1]),
        [(day2, 2)],
    )


def test_journal_counts_records_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, f"{tmp_path}/journal")
    for index in range(10):
        assert len(journal) == index
        journal.write(index, {"text": f"é{index}"})
    with pytest.raises(FileExistsError):
        journal.write(9, {})
    assert journal.last() == {"text": "é9"}


def test_register_uses_latest_version_and_old_versions_stay_readable(spark, workspace):
    table = workspace.table("payments")
    name = workspace.catalog_name("payments")
    versions = [
        make_labelled_df(spark, (1, 0)),
        make_labelled_df(spark, (2, 1)),
        spark.createDataFrame([("x",)], "other string"),
    ]
    for df in versions:
        table.write(df)
        table.register(name)
        assert spark.table(name).collect() == df.collect()
    assert [table.read(version).collect() for version in range(3)] == [
        df.collect() for df in versions
    ]
    for missing_version in (-1, 3):
        with pytest.raises(LookupError):
            table.read(missing_version)


def test_failed_and_rejected_commits_create_no_version(spark, workspace):
    table = workspace.table("payments")
    df = make_labelled_df(spark, (1, 0), (2, 0))
    table.write(df)
    with pytest.raises(Exception, match="interrupted"):
        table.write(inject_failure(df))
    with pytest.raises(Exception, match="interrupted"):
        table.merge(inject_failure(df), "id")
    with pytest.raises(ValueError, match="repeated keys"):
        table.merge(make_labelled_df(spark, (1, 1), (1, 0)), "id")
    with pytest.raises(ValueError, match="cannot merge"):
        table.merge(df.selectExpr("id", "string(label) AS label"), "id")
    assert [row[:2] for row in table.history().collect()] == [(0, "WRITE")]
    assert_same_rows(table.read(), df)


def test_register_after_merge_requires_rewrite(spark, workspace):
    table = workspace.table("payments")
    name = workspace.catalog_name("payments")
    table.write(make_labelled_df(spark, (1, 0), (2, 0), (3, 0)))
    table.merge(make_labelled_df(spark, (1, 1)), "id")
    with pytest.raises(ValueError, match="plain files"):
        table.register(name)
    table.merge(make_labelled_df(spark, (2, None)), "id", rewrite=True)
    table.register(name)
    assert_same_rows(spark.table(name), [(1, 1), (2, None), (3, 0)])
    assert_same_rows(
        table.read(changed_in="changed_in"), [(1, 1, 1), (2, None, 2), (3, 0, 0)]
    )
    assert to_tuples(table.changes([2])) == [(2, None, 2)]


def test_commits_are_idempotent_per_step(spark, workspace):
    for _ in range(2):
        table = workspace.table("payments")
        table.write(make_labelled_df(spark, (1, 0)), ("job", 0))
        table.merge(make_labelled_df(spark, (1, 1)), "id", ("job", 1))
    assert (table.describe().version, to_tuples(table.read())) == (1, [(1, 1)])


def test_merge_compaction_preserves_all_versions(spark, workspace, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PENDING_MERGES", 2)
    table, current = workspace.table("payments"), {key: (0, 0) for key in range(4)}
    table.write(make_labelled_df(spark, *[(key, 0) for key in current]))
    expected = [dict(current)]
    batches = [
        ({1: 1, 9: 1}, False),
        ({1: None, 2: 1}, False),
        ({2: 0}, False),
        ({3: 1, 8: 1}, True),
        ({8: 0}, False),
    ]
    for version, (updates, insert) in enumerate(batches, 1):
        assert (
            len(
                table.merge(
                    make_labelled_df(spark, *updates.items()), "id", insert=insert
                ).merges
            )
            <= 2
        )
        current |= {
            key: (label, version)
            for key, label in updates.items()
            if insert or key in current
        }
        expected.append(dict(current))
    for version, rows in enumerate(expected):
        assert_same_rows(
            table.read(version, changed_in="changed_in"),
            [(key, *row) for key, row in rows.items()],
        )
    assert table.describe(3).snapshot == table.describe(0).snapshot
    assert to_tuples(table.changes([3])) == [(2, 0, 3)]


def test_feature_table_metadata_survives_upsert_and_resets_on_publish(spark, workspace):
    store = workspace.features
    description = "It's 100% \\ ${x}"
    tags = {"owner": "risk team"}
    store.publish(
        "flags", make_labelled_df(spark, (1, 0), (2, 0)), "id", description, tags
    )
    for _ in range(2):
        metadata = store.upsert("flags", make_labelled_df(spark, (2, None), (3, 1)))
    assert (metadata.version, metadata.keys, metadata.description, metadata.tags) == (
        1,
        ["id"],
        description,
        tags,
    )
    name = workspace.catalog_name("flags")
    assert_same_rows(spark.table(name), [(1, 0), (2, None), (3, 1)])
    assert spark.catalog.getTable(name).description == description
    assert catalog.table_properties(spark, name) == {
        "primary_keys": "id",
        "tag.owner": "risk team",
    }

    store.publish("flags", make_labelled_df(spark, (1, 0)), "id", "plain")
    assert catalog.table_properties(spark, name) == {"primary_keys": "id"}


def test_rejected_writes_leave_feature_table_unchanged(spark, workspace):
    store = workspace.features
    valid_df = make_labelled_df(spark, (1, 0))
    store.publish("flags", valid_df, "id", "")
    for invalid_df in (
        make_labelled_df(spark, (None, 1)),
        make_labelled_df(spark, (2, 1), (2, 1)),
        valid_df.select("id", "label", "label"),
    ):
        with pytest.raises(ValueError):
            store.publish("flags", invalid_df, "id", "")
    with pytest.raises(ValueError):
        store.upsert("flags", make_labelled_df(spark, (1, 0), (1, 0)))
    assert (
        to_tuples(store.read("flags"))
        == to_tuples(spark.table(workspace.catalog_name("flags")))
        == [(1, 0)]
    )


def test_features_are_looked_up_by_name_and_key(spark, workspace):
    workspace.features.publish("flags", make_labelled_df(spark, (1, 7)), "id", "")
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int")
    assert_same_rows(
        workspace.features.attach(df, {"flags": ["label"]}),
        [(1, 7), (1, 7), (2, None), (None, None)],
    )
    with pytest.raises(ValueError, match="lacks size"):
        workspace.features.attach(df, {"flags": ["size"]})
