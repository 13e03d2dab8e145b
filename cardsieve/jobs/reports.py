"""Jobs that ingest raw feeds and build the monitoring report from the score log."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cardsieve.cluster import materialize, run_concurrently
from cardsieve.operators import monitoring
from cardsieve.operators.ordering import newest
from cardsieve.sources.feeds import (
    parse_card_feed,
    parse_score_log,
    score_log_schema,
    clear_accepted_raw_lines,
)
from cardsieve.sources.text import write_parquet

Tables = dict[str, DataFrame]


def deliver(tables: Mapping[str, DataFrame], folder: str) -> Tables:
    """Overwrite ``<folder>/<name>`` with each table as Parquet, and return the tables read back from storage."""

    def write_table(name: str) -> DataFrame:
        return write_parquet(tables[name], f"{folder}/{name}", "overwrite")

    return dict(
        zip(
            tables,
            run_concurrently(
                next(iter(tables.values())).sparkSession, write_table, tables
            ),
        )
    )


def load_card_feed(lines: DataFrame, folder: str) -> Tables:
    """Overwrite ``<folder>/card_feed``, routing valid lines to ``table=clean`` and the rest to ``table=quarantine``.

    Both partitions come from a single write, so the feed is read and parsed once. A quarantined line keeps its
    raw text, its status and any successfully parsed fields.
    """
    target_partition = expr("IF(status = 'ok', 'clean', 'quarantine')")
    parsed = clear_accepted_raw_lines(parse_card_feed(lines)).withColumn(
        "table", target_partition
    )
    stored = write_parquet(
        parsed, f"{folder}/card_feed", "overwrite", partition_by=["table"]
    )
    return {
        "clean": stored.filter("table = 'clean'").drop("table", "status", "raw_line"),
        "quarantine": stored.filter("table = 'quarantine'").drop("table"),
    }


def write_score_log_report(
    lines: DataFrame, folder: str, bins: int = 50, num_recent_rows: int = 50
) -> Tables:
    """Overwrite the monitoring report: ``detection``, ``histogram``, ``newest`` rows and ``unreadable`` lines."""
    log_columns = score_log_schema().names
    source_columns = [name for name in lines.columns if name != "raw_line"]
    parsed = materialize(clear_accepted_raw_lines(parse_score_log(lines)))
    valid_df = parsed.filter("status = 'ok'").select(*log_columns)
    report = {
        "detection": monitoring.detection_report(valid_df),
        "histogram": monitoring.histogram(valid_df, bins=bins),
        "newest": newest(
            valid_df,
            num_recent_rows,
            ["ts", "transaction_id", "score", "amount", "is_fraud"],
        ),
        "unreadable": parsed.filter("status != 'ok'").select(
            *source_columns, "raw_line"
        ),
    }
    return deliver(report, folder)
