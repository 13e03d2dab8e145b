"""Scoring and alerting on streams.

Lookups run per micro-batch. Large tables are prefiltered to the batch's join keys, so they are
scanned but not shuffled on every trigger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from cardsieve.cluster import cached
from cardsieve.models.registry import VersionSelector
from cardsieve.operators.cleaning import with_high_amount
from cardsieve.operators.enrichment import distinct_payment_details
from cardsieve.operators.evaluation import (
    CONFUSION_COUNTS,
    confusion,
    with_confusion_rates,
)
from cardsieve.operators.joins import lookup_join, prefilter_by_keys
from cardsieve.operators.monitoring import ALERT_THRESHOLD, filter_scored
from cardsieve.sources.keyed import KeyedTable
from cardsieve.sources.versioned import Step, VersionedTable
from cardsieve.streaming.sinks import (
    DEFAULT_TRIGGER_INTERVAL,
    append_once,
    append_new_rows,
    commit_batches,
)
from cardsieve.workspace import Workspace

ALERT_KEY = ["transaction_id", "ts"]


def score_payments(
    payments: DataFrame,
    workspace: Workspace,
    model_name: str,
    feature_table: str,
    folder: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    version: VersionSelector = None,
) -> StreamingQuery:
    """Score and append each payment, adding ``has_features``, ``fraud_score`` (a probability) and ``model_version``.

    The model is loaded once at startup, while each batch uses the latest published features. A feature
    table that is incompatible with the model is rejected before the stream starts.
    """
    version = workspace.models.describe(model_name, version).version
    model = workspace.models.load(model_name, version)
    model.inputs.require_columns(workspace.features.read(feature_table))

    def score_batch(batch_df: DataFrame, step: Step) -> None:
        join_keys, features_df = workspace.features.select(
            feature_table, model.inputs.features
        )
        with cached(batch_df):
            scored_df = model.with_looked_up_probability(
                batch_df,
                prefilter_by_keys(features_df, batch_df, join_keys),
                join_keys,
                "fraud_score",
            )
            append_once(
                scored_df.withColumn("model_version", lit(version)), folder, step
            )

    return commit_batches(payments, f"{folder}/_progress", score_batch, every=every)


def score_shop_payments(
    payments: DataFrame,
    workspace: Workspace,
    model_name: str,
    folder: str,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
    version: VersionSelector = None,
) -> StreamingQuery:
    """Score payments from their own columns, append them to ``<folder>/scored`` and maintain the ``quality`` report.

    The report contains cumulative confusion matrix counts, precision and recall for all labelled, scored payments.
    Each batch commits a new version of it.
    """
    version = workspace.models.describe(model_name, version).version
    model = workspace.models.load(model_name, version)
    quality_table = VersionedTable(workspace.spark, f"{folder}/quality")

    def score_batch(batch_df: DataFrame, step: Step) -> None:
        with cached(
            model.score(with_high_amount(batch_df)).withColumn(
                "model_version", lit(version)
            )
        ) as scored_df:
            append_once(scored_df, f"{folder}/scored", step)
            metrics_df = confusion(scored_df, "probability", 0.5)
            if quality_table.latest():
                combined_df = metrics_df.unionByName(quality_table.read())
                metrics_df = with_confusion_rates(
                    combined_df.agg(
                        *[F.sum(name).alias(name) for name in CONFUSION_COUNTS]
                    )
                )
            quality_table.write(metrics_df, step)

    return commit_batches(payments, f"{folder}/_progress", score_batch, every=every)


def raise_alerts(
    scores: DataFrame,
    payments: DataFrame,
    customer_features: DataFrame,
    folder: str,
    threshold: float = ALERT_THRESHOLD,
    every: str | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append one alert per scoring event above the threshold, enriched with the customer ID and customer features.

    At startup, ``payments`` and ``customer_features`` are joined into a lookup table keyed by transaction ID, so each
    batch reads only the files for its own IDs. Duplicates can arrive arbitrarily late but share the original's ``ts``,
    so alerts are deduplicated against those already written for that date. The stream itself is stateless.
    """
    payment_customers_df = distinct_payment_details(payments, ["customer_id"])
    enriched_df = lookup_join(
        payment_customers_df, customer_features, "customer_id", key_source=payments
    )
    lookup_path = Workspace.scratch(payments.sparkSession).path("alert_context")
    lookup_table = KeyedTable.write(
        enriched_df, "transaction_id", lookup_path, payments.count()
    )

    def write_alerts(batch_df: DataFrame, step: Step) -> None:
        with cached(batch_df.dropDuplicates(ALERT_KEY)) as deduped_df, cached(
            lookup_table.attach(deduped_df)
        ) as alerts_df:
            append_new_rows(alerts_df, folder, ALERT_KEY)

    high_scores_df = (
        filter_scored(scores)
        .filter(col("score") > threshold)
        .select(*ALERT_KEY, "score", "amount")
    )
    return commit_batches(
        high_scores_df, f"{folder}/_progress", write_alerts, every=every
    )
