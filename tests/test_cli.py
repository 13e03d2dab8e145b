import re
import shutil
from pathlib import Path

import pytest

from cardsieve import cli
from cardsieve.jobs import detection
from cardsieve.plans import all_sql_statements
from cardsieve.sources import feeds
from cardsieve.sources.tables import load
from cardsieve.sources.text import write_csv
from cardsieve.streaming.monitors import read_report
from cardsieve.streaming.sinks import read_appended
from cardsieve.workspace import Workspace
from tests.support import assert_same_rows, connect_duckdb, to_tuples


def run(command, *flags, **options):
    arguments = [
        str(part)
        for name, value in options.items()
        for part in (f"--{name.replace('_', '-')}", value)
    ]
    cli.main([command, *flags, *arguments])


def create_inbox(folder: Path, table: str) -> Path:
    (folder / "inbox").mkdir(exist_ok=True)
    shutil.copyfile(
        table, folder / "inbox" / f"{len(list(folder.glob('inbox/*')))}.parquet"
    )
    return folder / "inbox"


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert "--" in capsys.readouterr().out


def test_query(spark, data_dir, tmp_path):
    run("query", name="threshold_sweep", data=data_dir, output=tmp_path / "sweep")
    assert spark.read.parquet(f"{tmp_path}/sweep").count() == 5


def test_customer_features_from_csv_files(spark, data_dir, tmp_path, capsys):
    write_csv(load(spark, data_dir, "daily_transactions"), f"{tmp_path}/csv")
    options = {
        "workspace": tmp_path,
        "source": f"csv:{tmp_path}/csv",
        "as_of": "2025-03-01",
        "metrics": "tx_count",
    }
    run("publish-customers", "--windows", "3", "10", **options)
    assert spark.table("cardsieve.customer_features").columns == [
        "customer_id",
        "tx_count_3d",
        "tx_count_10d",
    ]
    assert (
        Workspace(spark, str(tmp_path))
        .features.describe("customer_features")
        .tags["window_sizes"]
        == "3,10"
    )
    run("list-features", workspace=tmp_path, name="customer_features")
    assert "tx_count_10d|bigint" in capsys.readouterr().out


def test_watch_recent_uses_custom_threshold_and_size(spark, data_dir, tmp_path):
    inbox = create_inbox(tmp_path, f"{data_dir}/scored_transactions.parquet")
    run(
        "watch-recent",
        "--drain",
        inbox=inbox,
        output=tmp_path / "out",
        threshold=650,
        size=300,
    )
    report = read_report(spark, f"{tmp_path}/out", "detection").first()
    assert (report.threshold, report.total_count) == (650, 300)


def write_raw_files(spark, data_dir, feed, folder: Path) -> Path:
    feeds.load_feed(spark, data_dir, feed).select("raw_line").write.text(
        str(folder / feed)
    )
    return folder / feed


def test_raw_feed_counts_match_reference_sql(spark, data_dir, tmp_path):
    card_dir, score_dir, web_dir = (
        write_raw_files(spark, data_dir, feed, tmp_path)
        for feed in ("card_csv", "score_csv", "web_json")
    )
    run("load-card-feed", input=card_dir, output=tmp_path)
    run("score-report", input=score_dir, output=tmp_path / "report")
    run("land-web-feed", "--drain", inbox=web_dir, output=tmp_path / "shop")

    def get_expected_value(query, expression):
        return (
            connect_duckdb(data_dir)
            .sql(f"SELECT {expression} FROM ({all_sql_statements()[query]})")
            .fetchall()[0][0]
        )

    clean_df = spark.read.parquet(f"{tmp_path}/card_feed/table=clean")
    assert clean_df.count() == get_expected_value(
        "ingest_card_csv", "count_if(status = 'ok')"
    )
    report_df = spark.read.parquet(f"{tmp_path}/report/detection")
    assert report_df.first().total_count == get_expected_value(
        "score_monitor_report", "total_count"
    )
    assert spark.read.parquet(f"{tmp_path}/shop").count() == get_expected_value(
        "ingest_json_stream", "count(*)"
    )


def test_batch_and_streaming_label_merges_match(spark, data_dir, tmp_path, capsys):
    common_options = {
        "workspace": tmp_path,
        "source": f"{data_dir}/daily_transactions.parquet",
    }
    label_updates_path = f"{data_dir}/label_updates.parquet"
    run("mature-labels", reports=label_updates_path, **common_options)
    run("audit-labels", workspace=tmp_path)
    assert re.findall("WRITE|MERGE", capsys.readouterr().out) == [
        "WRITE",
        "MERGE",
        "MERGE",
        "MERGE",
    ]
    run(
        "merge-labels",
        "--drain",
        inbox=create_inbox(tmp_path, label_updates_path),
        **common_options,
    )
    tables = [
        Workspace(spark, str(tmp_path)).table(name).read()
        for name in ("payments", "live_payments")
    ]
    assert_same_rows(*[table.select("transaction_id", "is_fraud") for table in tables])


def test_alerts_are_enriched_with_customer_features(spark, data_dir, tmp_path):
    source = f"{data_dir}/daily_transactions.parquet"
    scored_path = f"{data_dir}/scored_transactions.parquet"
    run(
        "backfill-customers",
        source=source,
        dates="2025-04-29",
        output=tmp_path / "past",
    )
    run(
        "refresh-customers",
        source=source,
        workspace=tmp_path,
        as_of="2025-04-29",
        name="spending",
    )
    path_options = {
        "workspace": tmp_path,
        "inbox": create_inbox(tmp_path, scored_path),
        "output": tmp_path / "alerts",
    }
    run(
        "raise-alerts",
        "--drain",
        source=source,
        features="spending",
        threshold=900,
        **path_options,
    )
    alerts_df = read_appended(spark, f"{tmp_path}/alerts")
    backfill_df = spark.read.parquet(f"{tmp_path}/past").drop("as_of")
    assert alerts_df.selectExpr("min(score)").first()[0] > 900
    assert (
        set()
        < set(
            to_tuples(alerts_df.filter("tx_count_30d > 0").select(*backfill_df.columns))
        )
        <= set(to_tuples(backfill_df))
    )


def test_investigate_builds_case_files_for_given_ids(spark, data_dir, tmp_path):
    transaction_id = (
        load(spark, data_dir, "case_transactions").dropna().first().transaction_id
    )
    table_paths = {
        "source": f"{data_dir}/case_transactions.parquet",
        "cardholders": f"{data_dir}/cardholders.parquet",
    }
    run(
        "investigate",
        ids=transaction_id,
        formula="2 * feature2",
        output=tmp_path,
        **table_paths,
    )
    contributions_df = spark.read.parquet(f"{tmp_path}/contributions").filter(
        "contribution != 0"
    )
    assert [row[:2] for row in contributions_df.collect()] == [
        (transaction_id, "feature2")
    ]


def test_live_scoring_uses_promoted_model_version(spark, data_dir, tmp_path, capsys):
    source = f"{data_dir}/card_transactions.parquet"
    workspace = Workspace(spark, str(tmp_path))
    run("publish-cards", workspace=tmp_path, source=source)
    run("train-cards", workspace=tmp_path, source=source, params='{"rounds": 2}')
    run("promote", workspace=tmp_path)
    search_space = '{"max_depth": [1, 2], "subsample": {"low": 0.6, "high": 1}}'
    run(
        "tune-cards",
        workspace=tmp_path,
        source=source,
        params='{"rounds": 2}',
        space=search_space,
        trials=2,
    )
    path_options = {
        "inbox": create_inbox(tmp_path, source),
        "output": tmp_path / "live",
    }
    run(
        "score-live",
        "--drain",
        workspace=tmp_path,
        version="production",
        **path_options,
    )
    run("score", workspace=tmp_path, source="table:cardsieve.card_features", version=1)

    live_scores_df = (
        read_appended(spark, f"{tmp_path}/live")
        .filter("has_features")
        .select("card_number", "fraud_score")
    )
    assert_same_rows(
        live_scores_df.distinct(),
        workspace.table("scored").read().select("card_number", "probability"),
    )
    capsys.readouterr()
    run("list-models", workspace=tmp_path)
    assert re.search(
        r"2\|boosted.*val_auc.*\n.*1\|boosted.*test_auc", capsys.readouterr().out
    )


def test_forest_and_customer_models_use_cli_parameters(spark, data_dir, tmp_path):
    run(
        "train-forest",
        workspace=tmp_path,
        source=f"{data_dir}/web_transactions.parquet",
        params='{"trees": 3}',
    )
    tuning_options = {
        "as_of": "2025-04-29",
        "params": '{"rounds": 2}',
        "trials": 1,
        "decline_rate": 0.1,
        "sample": 0.5,
    }
    run(
        "tune-customers",
        workspace=tmp_path,
        source=f"{data_dir}/daily_transactions.parquet",
        **tuning_options,
    )
    workspace = Workspace(spark, str(tmp_path))
    assert [
        workspace.models.load(name).trees.getNumTrees
        for name in ("shop_forest", "customer_model")
    ] == [3, 2]
    sampled_row_count = (
        spark.read.parquet(f"{tmp_path}/reports/customer_model/trials")
        .first()
        .input_rows
    )
    assert sampled_row_count == pytest.approx(
        workspace.table("customer_model_input").read().count() / 2, rel=0.1
    )


def test_detection_resumes_without_rerunning_completed_stages(
    spark, data_dir, tmp_path, monkeypatch
):
    raw_dir = write_raw_files(spark, data_dir, "card_csv", tmp_path)
    history_path = f"{data_dir}/card_transactions.parquet"
    workspace = Workspace(spark, f"{tmp_path}/workspace")
    options = {
        "workspace": workspace.root,
        "raw": raw_dir,
        "source": history_path,
        "params": '{"rounds": 3}',
    }
    options["inbox"] = create_inbox(tmp_path, history_path)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(detection, "fit_card_booster", lambda *_, **__: 1 / 0)
        run("detect", "--drain", **options)
    run("detect", "--drain", **options)
    first_metrics = (
        detection.get_current_detection_metrics(workspace).orderBy("threshold").first()
    )
    create_inbox(tmp_path, history_path)
    run("detect", "--drain", **options)
    second_metrics = (
        detection.get_current_detection_metrics(workspace).orderBy("threshold").first()
    )

    assert (
        first_metrics.total_count == load(spark, data_dir, "card_transactions").count()
    )
    assert (
        first_metrics.fraud_detection_rate
        > 1.5 * first_metrics.flagged_count / first_metrics.total_count
    )
    assert (second_metrics.total_count, second_metrics.detected_count) == (
        2 * first_metrics.total_count,
        2 * first_metrics.detected_count,
    )
    assert workspace.table("card_payments").describe().version == 0
    assert workspace.features.describe("card_features").version == 0
    assert workspace.table("card_payments").read().count() > first_metrics.total_count
    assert (
        len(workspace.models.versions(detection.MODEL))
        == workspace.runs.read().count()
        == 1
    )


def test_live_shop_scoring_uses_previous_version_after_rollback(
    spark, data_dir, tmp_path, capsys
):
    source = f"{data_dir}/web_transactions.parquet"
    model_options = {"workspace": tmp_path, "model": "shop_forest"}
    for columns in (["amount"], ["amount", "channel"]):
        run(
            "train-forest",
            "--columns",
            *columns,
            workspace=tmp_path,
            source=source,
            params='{"trees": 2}',
        )
        run("promote", **model_options)
    run("roll-back", **model_options)
    run("list-stages", **model_options)
    assert re.search(r"production\|roll back\| +1\|", capsys.readouterr().out)
    scoring_options = {
        "inbox": create_inbox(tmp_path, source),
        "output": tmp_path / "live",
        "version": "production",
    }
    run("score-shop-live", "--drain", **model_options, **scoring_options)
    assert to_tuples(
        read_appended(spark, f"{tmp_path}/live/scored")
        .select("model_version")
        .distinct()
    ) == [(1,)]
