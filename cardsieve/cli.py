"""Command-line interface: ``python -m cardsieve <command> --help``.

A source is a Parquet path, ``csv:<path>`` for CSV files with a header, or ``table:<name>`` for a catalog table.
"""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve import plans
from cardsieve.jobs import (
    card_model,
    detection,
    features,
    investigation,
    labels,
    reports,
    training,
)
from cardsieve.models import tuning
from cardsieve.models.training import EARLY_STOPPING_PARAMS, Boosting, Forest
from cardsieve.operators import (
    cases,
    customer_features,
    evaluation,
    monitoring,
    shapley,
)
from cardsieve.sources import feeds
from cardsieve.sources.tables import SCHEMAS, read_source
from cardsieve.sources.text import write_parquet
from cardsieve.streaming import feedback, landing, monitors, scoring
from cardsieve.streaming.sinks import AVAILABLE_NOW, DEFAULT_TRIGGER_INTERVAL
from cardsieve.streaming.sources import (
    create_small_state_session,
    stream_folder,
    stream_lines,
)
from cardsieve.workspace import Workspace

Option = tuple[str, dict]
Command = Callable[[SparkSession, Namespace], DataFrame | list[StreamingQuery]]

COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def option(flag: str, help_text: str, **kwargs: object) -> Option:
    """Define a CLI option, which is required unless it has a default."""
    return flag, {"help": help_text, "required": "default" not in kwargs, **kwargs}


def command(*options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = handler, options
        return handler

    return register


def search_space(text: str) -> tuning.SearchSpace:
    return {
        name: tuning.Between(**v) if isinstance(v, dict) else v
        for name, v in json.loads(text).items()
    }


def version_or_stage(text: str) -> int | str:
    return int(text) if text.isdigit() else text


def make_name_option(default: str) -> Option:
    return option("--name", "name of the resulting table or model", default=default)


WORKSPACE = option("--workspace", "shared folder for tables, features, models and runs")
SOURCE = option("--source", "the payments")
OUTPUT = option("--output", "folder for the results")
INBOX = option("--inbox", "folder in which new files land")
AS_OF = option("--as-of", "last date of the lookback windows", type=date.fromisoformat)
PARAMS = option(
    "--params",
    'model parameters, such as {"max_depth": 4}',
    type=json.loads,
    default={},
)
MODEL = option("--model", "name of the registered model", default="card_model")
VERSION = option(
    "--version",
    "its version or stage; by default the latest",
    type=version_or_stage,
    default=None,
)
FEATURE_TABLE = option(
    "--features", "name of the card feature table", default=features.CARD_FEATURES
)
THRESHOLD = option(
    "--threshold",
    "score above which fraud is detected",
    type=float,
    default=monitoring.ALERT_THRESHOLD,
)
TRIGGER = (
    option("--every", "time between batches", default=DEFAULT_TRIGGER_INTERVAL),
    option(
        "--drain",
        "catch up, then stop",
        dest="every",
        action="store_const",
        const=AVAILABLE_NOW,
        default=DEFAULT_TRIGGER_INTERVAL,
    ),
)


def _get_workspace(spark: SparkSession, args: Namespace) -> Workspace:
    return Workspace(spark, args.workspace)


@command(
    option("--name", "the query", choices=sorted(plans.all_queries()), metavar="NAME"),
    option("--data", "folder with the standard tables"),
    option("--output", "Parquet folder to write the result to", default=None),
)
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    result_df = plans.all_queries()[args.name](spark, args.data)
    return write_parquet(result_df, args.output) if args.output else result_df


@command(option("--input", "the raw CSV files"), OUTPUT)
def load_card_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the raw card feed into a clean table and quarantine invalid records."""
    tables = reports.load_card_feed(feeds.read_lines(spark, args.input), args.output)
    return tables["quarantine"].groupBy("status").count()


@command(option("--input", "the scorer's CSV log"), OUTPUT)
def score_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the monitoring report for the scoring log."""
    return reports.write_score_log_report(
        feeds.read_lines(spark, args.input), args.output
    )["detection"]


@command(WORKSPACE, SOURCE, make_name_option(features.CARD_FEATURES))
def publish_cards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the card feature table."""
    payments = read_source(spark, args.source, "card_transactions")
    return features.publish_card_features(
        _get_workspace(spark, args), payments, args.name
    )


@command(
    WORKSPACE,
    SOURCE,
    AS_OF,
    option("--windows", "lookback windows in days", type=int, nargs="+", default=None),
    option(
        "--metrics",
        "metrics for each window",
        nargs="+",
        choices=list(customer_features.METRICS),
        default=None,
    ),
    option("--owner", "who answers for the table", default=features.OWNER),
    make_name_option(features.CUSTOMER_FEATURES),
)
def publish_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the customer feature table with the 16 standard features, or the given windows and metrics."""
    selected_features = customer_features.STANDARD_FEATURES
    if args.windows or args.metrics:
        metrics = args.metrics or customer_features.SPENDING_METRICS
        selected_features = customer_features.feature_grid(
            args.windows or [30], metrics
        )
    payments = read_source(spark, args.source, "daily_transactions")
    return features.publish_customer_features(
        _get_workspace(spark, args),
        payments,
        args.as_of,
        selected_features,
        name=args.name,
        owner=args.owner,
        source=args.source,
    )


@command(WORKSPACE, option("--name", "name of the feature table"))
def list_features(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the features of a published table, with their coverage and the table's description and tags."""
    return _get_workspace(spark, args).features.list_features(args.name)


@command(WORKSPACE, SOURCE, AS_OF, make_name_option(features.MONTHLY_FEATURES))
def refresh_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the 30-day customer features as of a date."""
    payments = read_source(spark, args.source, "daily_transactions")
    return features.refresh_customer_features(
        _get_workspace(spark, args), payments, args.as_of, args.name
    )


@command(
    SOURCE,
    option("--dates", "the as-of dates", type=date.fromisoformat, nargs="+"),
    OUTPUT,
)
def backfill_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill the 30-day customer features for the given as-of dates."""
    payments = read_source(spark, args.source, "daily_transactions")
    return features.backfill_customer_features(payments, args.dates, args.output)


@command(
    WORKSPACE,
    SOURCE,
    option("--reports", "the late label reports"),
    make_name_option("payments"),
)
def mature_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store payments, merge late-arriving labels as new table versions, and report the label maturity curve."""
    payments = read_source(spark, args.source, "daily_transactions")
    label_updates = read_source(spark, args.reports, "label_updates")
    return labels.report_label_maturity(
        _get_workspace(spark, args), payments, label_updates, name=args.name
    )["curve"]


@command(WORKSPACE, option("--name", "name of the payment table", default="payments"))
def audit_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions that mature-labels stored, with what each merge received, matched and changed."""
    return labels.build_audit_history(
        _get_workspace(spark, args).table(args.name)
    ).orderBy("version")


@command(
    SOURCE,
    option("--cardholders", "the customer profiles"),
    option(
        "--ids",
        "payments to investigate; by default those under review",
        nargs="+",
        default=None,
    ),
    option("--formula", "the score to explain, in SQL", default=cases.CASE_FORMULA),
    OUTPUT,
)
def investigate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write case files for the selected payments."""
    payments = read_source(spark, args.source, "case_transactions")
    selected_payments = payments.filter(
        payments.transaction_id.isin(args.ids) if args.ids else "under_review"
    )
    cardholders = read_source(spark, args.cardholders, "cardholders")
    scorer = shapley.formula_scorer(args.formula)
    return investigation.build_case_files(
        selected_payments, payments, cardholders, scorer, args.output
    )["cases"]


@command(
    WORKSPACE,
    SOURCE,
    PARAMS,
    make_name_option("shop_forest"),
    option(
        "--columns", "the feature columns", nargs="+", default=training.SHOP_FEATURES
    ),
)
def train_forest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and register the baseline random forest on shop payments."""
    workspace = _get_workspace(spark, args)
    payments = read_source(spark, args.source, "web_transactions")
    training.train_shop_forest(
        workspace, payments, args.name, Forest(**args.params), args.columns
    )
    return workspace.model_history(args.name)


@command(WORKSPACE, SOURCE, PARAMS, FEATURE_TABLE, make_name_option("card_model"))
def train_cards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and register boosted trees on published card features."""
    workspace = _get_workspace(spark, args)
    payments = read_source(spark, args.source, "card_transactions")
    card_model.train_card_booster(
        workspace,
        payments,
        args.name,
        replace(EARLY_STOPPING_PARAMS, **args.params),
        args.features,
    )
    return workspace.model_history(args.name)


@command(
    WORKSPACE,
    SOURCE,
    PARAMS,
    make_name_option("point_in_time_model"),
    option(
        "--patience",
        "rounds without a better validation AUC before stopping",
        type=int,
        default=EARLY_STOPPING_PARAMS.patience,
    ),
)
def train_point_in_time(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and register the card model on point-in-time features."""
    workspace = _get_workspace(spark, args)
    payments = read_source(spark, args.source, "card_transactions")
    params = Boosting(**{"patience": args.patience} | args.params)
    card_model.train_point_in_time_booster(workspace, payments, args.name, params)
    return workspace.model_history(args.name)


@command(
    WORKSPACE,
    SOURCE,
    PARAMS,
    make_name_option("customer_feature_model"),
    option(
        "--features",
        "name of the customer feature table",
        default=features.CUSTOMER_FEATURES,
    ),
    option(
        "--decline-rate",
        "share of the held-out payments to decline",
        type=float,
        default=evaluation.DECLINE_RATE,
    ),
)
def train_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and register boosted trees on every feature of a published customer table."""
    workspace = _get_workspace(spark, args)
    payments = read_source(spark, args.source, "daily_transactions")
    params = Boosting(**args.params)
    training.train_on_feature_table(
        workspace, payments, args.features, args.name, params, args.decline_rate
    )
    return workspace.model_history(args.name)


@command(
    WORKSPACE,
    SOURCE,
    PARAMS,
    FEATURE_TABLE,
    option(
        "--space",
        'what to search, such as {"max_depth": [3, 5], "subsample": {"low": 0.6, "high": 1}}',
        type=search_space,
        default=tuning.CARD_SEARCH_SPACE,
    ),
    option("--trials", "number of settings to try", type=int, default=25),
    make_name_option("card_model"),
)
def tune_cards(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the card model's hyperparameters for the best AUC."""
    workspace = _get_workspace(spark, args)
    payments = read_source(spark, args.source, "card_transactions")
    base_params = replace(
        (
            EARLY_STOPPING_PARAMS
            if "patience" in args.params
            else card_model.BASE_TRIAL_PARAMS
        ),
        **args.params,
    )
    return card_model.tune_card_booster(
        workspace,
        payments,
        args.space,
        args.trials,
        args.name,
        base_params,
        args.features,
    )


@command(
    WORKSPACE,
    SOURCE,
    AS_OF,
    PARAMS,
    option(
        "--decline-rate",
        "share of payments that may be declined",
        type=float,
        default=evaluation.DECLINE_RATE,
    ),
    option("--trials", "number of settings to try", type=int, default=10),
    option(
        "--sample", "share of payments to use; by default all", type=float, default=None
    ),
    make_name_option("customer_model"),
)
def tune_customers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune the customer model's hyperparameters for the highest detected fraud value."""
    payments = read_source(spark, args.source, "daily_transactions")
    base_params = Boosting(**args.params)
    tuning_kwargs = {
        "decline_rate": args.decline_rate,
        "trials": args.trials,
        "name": args.name,
        "sample": args.sample,
    }
    return training.tune_customer_booster(
        _get_workspace(spark, args),
        payments,
        args.as_of,
        base=base_params,
        **tuning_kwargs,
    )["trials"]


@command(WORKSPACE, MODEL)
def list_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions of a registered model, with the parameters and metrics of their runs."""
    return _get_workspace(spark, args).model_history(args.model)


@command(
    WORKSPACE,
    MODEL,
    VERSION,
    option("--stage", "the stage to point at it", default="production"),
)
def promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Promote a registered model version to a stage and show the run that produced it."""
    workspace = _get_workspace(spark, args)
    promoted = workspace.models.promote(args.model, args.stage, args.version)
    return workspace.model_history(args.model).filter(f"version = {promoted.version}")


@command(
    WORKSPACE, MODEL, option("--stage", "the stage to roll back", default="production")
)
def roll_back(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back a stage to its previous model version."""
    registry = _get_workspace(spark, args).models
    registry.roll_back(args.model, args.stage)
    return registry.stage_history(args.model)


@command(WORKSPACE, MODEL)
def list_stages(spark: SparkSession, args: Namespace) -> DataFrame:
    """List every promotion and rollback of a registered model."""
    return _get_workspace(spark, args).models.stage_history(args.model)


@command(
    WORKSPACE,
    option("--reports", "one batch of label reports"),
    make_name_option("payments"),
)
def apply_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge a batch of label updates into the payments table and list the batch's duplicate IDs."""
    label_updates = read_source(spark, args.reports, "label_updates")
    return labels.apply_label_batch(
        _get_workspace(spark, args), label_updates, args.name
    )


@command(WORKSPACE, SOURCE, MODEL, VERSION, make_name_option("scored"))
def score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a table that contains a registered model's feature columns."""
    df = read_source(spark, args.source)
    return training.score_table(
        _get_workspace(spark, args), df, args.model, args.name, args.version
    )


# Streaming jobs whose only input is an inbox directory: name -> (job, input schema name, whether its state is small).
STREAMING_JOBS = {
    "land-scores": (landing.land_scores, "scored_transactions", True),
    "payment-features": (landing.land_payment_features, "web_transactions", True),
    "channels": (monitors.watch_channel_counts, "web_transactions", True),
    "amounts": (monitors.watch_amounts, "web_transactions", True),
    "detection": (monitors.watch_detection, "scored_transactions", True),
    "cards": (monitors.watch_cards, "card_transactions", False),
}


@command(
    option("--job", "what to keep current", choices=list(STREAMING_JOBS)),
    INBOX,
    OUTPUT,
    *TRIGGER,
)
def watch(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Run a streaming ingestion or monitoring job on a directory of Parquet files."""
    job, schema_name, has_small_state = STREAMING_JOBS[args.job]
    stream = stream_folder(
        create_small_state_session(spark) if has_small_state else spark,
        args.inbox,
        SCHEMAS[schema_name],
    )
    return [job(stream, args.output, every=args.every)]


@command(
    INBOX,
    OUTPUT,
    THRESHOLD,
    option("--size", "payments in the window", type=int, default=1000),
    *TRIGGER,
)
def watch_recent(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Maintain detection metrics and score histograms over a sliding window of the latest scores."""
    scores = stream_folder(spark, args.inbox, SCHEMAS["scored_transactions"])
    return [
        monitors.watch_recent_detection(
            scores, args.output, args.threshold, args.size, every=args.every
        )
    ]


@command(INBOX, OUTPUT, *TRIGGER)
def land_web_feed(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Ingest the shop's JSON Lines files into a typed table and quarantine invalid records."""
    return [
        landing.land_web_feed(stream_lines(spark, args.inbox), args.output, args.every)
    ]


@command(WORKSPACE, SOURCE, INBOX, make_name_option("live_payments"), *TRIGGER)
def merge_labels(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Initialize the payments table once, then merge label updates into it as they arrive."""
    table = _get_workspace(spark, args).table(args.name)
    landing.initialize_payments_table(
        table, read_source(spark, args.source, "daily_transactions")
    )
    return [
        landing.merge_label_reports(
            stream_folder(spark, args.inbox, SCHEMAS["label_updates"]),
            table,
            args.every,
        )
    ]


@command(
    WORKSPACE,
    SOURCE,
    option(
        "--features",
        "name of the customer feature table",
        default=features.CUSTOMER_FEATURES,
    ),
    INBOX,
    OUTPUT,
    THRESHOLD,
    *TRIGGER,
)
def raise_alerts(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Append an alert, enriched with customer features, for each incoming score above the threshold."""
    scores = stream_folder(spark, args.inbox, SCHEMAS["scored_transactions"])
    payments = read_source(spark, args.source, "daily_transactions")
    features_df = _get_workspace(spark, args).features.read(args.features)
    return [
        scoring.raise_alerts(
            scores, payments, features_df, args.output, args.threshold, args.every
        )
    ]


@command(
    INBOX,
    option("--reports", "folder in which label reports land"),
    OUTPUT,
    THRESHOLD,
    *TRIGGER,
)
def watch_feedback(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Update daily detection metrics as scores and late labels arrive."""
    scores = stream_folder(spark, args.inbox, SCHEMAS["scored_transactions"])
    label_updates = stream_folder(spark, args.reports, SCHEMAS["label_updates"])
    return feedback.start_feedback_monitor(
        scores, label_updates, args.output, args.threshold, args.every
    )


@command(
    WORKSPACE,
    option("--model", "name of the forest", default="shop_forest"),
    VERSION,
    INBOX,
    OUTPUT,
    *TRIGGER,
)
def score_shop_live(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Score a stream of shop payments and track precision and recall."""
    payment_stream = stream_folder(spark, args.inbox, SCHEMAS["web_transactions"])
    workspace = _get_workspace(spark, args)
    return [
        scoring.score_shop_payments(
            payment_stream, workspace, args.model, args.output, args.every, args.version
        )
    ]


@command(WORKSPACE, MODEL, VERSION, FEATURE_TABLE, INBOX, OUTPUT, *TRIGGER)
def score_live(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Score a stream of card payments."""
    payment_stream = stream_folder(spark, args.inbox, SCHEMAS["card_transactions"])
    workspace = _get_workspace(spark, args)
    return [
        scoring.score_payments(
            payment_stream,
            workspace,
            args.model,
            args.features,
            args.output,
            args.every,
            args.version,
        )
    ]


@command(
    WORKSPACE,
    option("--raw", "the raw card CSV files"),
    option("--source", "earlier card payments"),
    INBOX,
    PARAMS,
    option(
        "--release", "raise this to store, publish and train anew", type=int, default=1
    ),
    *TRIGGER,
)
def detect(spark: SparkSession, args: Namespace) -> list[StreamingQuery]:
    """Run the end-to-end pipeline from raw card files to live scoring and monitoring; rerun to resume."""
    raw_lines = feeds.read_lines(spark, args.raw)
    history = read_source(spark, args.source, "card_transactions")
    payment_stream = stream_folder(spark, args.inbox, SCHEMAS["card_transactions"])
    params = replace(EARLY_STOPPING_PARAMS, **args.params)
    return detection.run_detection(
        _get_workspace(spark, args),
        raw_lines,
        history,
        payment_stream,
        args.release,
        params,
        args.every,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardsieve", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then show its first result rows or block until its streaming queries stop or one fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("cardsieve").setLevel(logging.INFO)
    result = args.run(SparkSession.builder.appName("cardsieve").getOrCreate(), args)
    if isinstance(result, DataFrame):
        result.show(truncate=60)
        return
    while result:
        result = [
            streaming_query
            for streaming_query in result
            if not streaming_query.awaitTermination(1)
        ]
