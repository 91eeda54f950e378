"""Command-line interface: ``python -m riskmill <job> ...`` runs one job against a datamart and a model store."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskmill.feeds import CLICKSTREAM, FINANCIALS, LEDGER
from riskmill.models.store import ImportedModelStore, ModelStore
from riskmill.months import month_range
from riskmill.operators.labels import add_lagged_labels
from riskmill.plans.bronze import load_branch_deliveries, load_bronze
from riskmill.plans.etl import backfill, build_history
from riskmill.plans.gold import build_gold
from riskmill.plans.late_ledger import refresh_late_ledger
from riskmill.plans.lifecycle import run_lifecycle
from riskmill.plans.model_ready import build_model_ready
from riskmill.plans.monitoring import Monitored, monitor, stored_reports
from riskmill.plans.promotion import promote, update_registry
from riskmill.plans.scoring import score_loans
from riskmill.plans.shadow import evaluate_candidates
from riskmill.plans.silver import load_silver, read_silver
from riskmill.plans.training import retrain
from riskmill.queries.catalog import QUERIES
from riskmill.runtime import materialize, tune_session
from riskmill.settings import DEFAULTS, load_settings
from riskmill.sources.tables import Datamart, Layer
from riskmill.streaming.arrivals import StreamConfig, read_feed_stream
from riskmill.streaming.clicks import update_click_features
from riskmill.streaming.ledger import append_to_silver, upsert_labels
from riskmill.streaming.merge import LiveTables
from riskmill.streaming.monitoring import (
    update_category_drift,
    update_confusion_metrics,
)
from riskmill.streaming.scoring import score_loan_stream

MAX_DISPLAY_ROWS = 240


def first_of_month(text: str) -> date:
    """Parse a month argument such as ``2024-06`` or ``2024-06-01``."""
    month = date.fromisoformat(text if text.count("-") == 2 else f"{text}-01")
    if month.day != 1:
        raise argparse.ArgumentTypeError(f"{text} is not the first of a month")
    return month


OPTIONS = {
    "raw": {"help": "folder of the delivered CSV files"},
    "inbox": {"help": "folder or glob under which the feed's files arrive"},
    "late": {
        "help": "Parquet file or folder of raw ledger rows that came after their month was run"
    },
    "mart": {"help": "folder of the datamart"},
    "models": {"help": "folder of the model store"},
    "imported": {
        "help": "folder of exported model tables that the model store starts from"
    },
    "month": {
        "type": first_of_month,
        "help": "the month to run, or the first of a range",
    },
    "through": {"type": first_of_month, "help": "the last month of the range"},
    "baseline": {
        "type": first_of_month,
        "help": "the silver month that drift is measured from",
    },
    "run-id": {
        "help": "a run that is started again under the same id skips the steps that it finished"
    },
    "format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "format of the arriving files",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '5 minutes'"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "tables": {"help": "folder of the lender's tables, each as <name>.parquet"},
    "output": {
        "help": "new folder for the result as Parquet; without it, the first rows are shown"
    },
    "settings": {"help": "TOML file with the settings that differ from the defaults"},
}


class JobContext:
    """Builds job inputs from the parsed command-line options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.settings = (
            load_settings(options.settings) if options.settings else DEFAULTS
        )

    @property
    def mart(self) -> Datamart:
        return Datamart(self.spark, self.options.mart)

    @property
    def live(self) -> LiveTables:
        return LiveTables(self.mart)

    @property
    def models(self) -> ModelStore:
        max_rows = self.settings.training.max_model_rows
        if self.options.imported:
            export_layer = Layer(self.spark, self.options.imported, ".parquet")
            return ImportedModelStore(
                self.spark, self.options.models, export_layer, max_rows
            )
        return ModelStore(self.spark, self.options.models, max_rows)

    @property
    def span(self) -> tuple[date, date]:
        return self.options.month, self.options.through or self.options.month

    @property
    def months(self) -> list[date] | None:
        return month_range(*self.span) if self.options.month else None

    @property
    def stream_run(self) -> StreamConfig:
        return StreamConfig(
            f"{self.options.mart}/checkpoints/{self.options.job}", self.options.interval
        )

    def arrivals(self, feed: str) -> DataFrame:
        return read_feed_stream(
            self.spark,
            self.options.inbox,
            self.settings.feeds[feed],
            self.options.format,
        )


@dataclass(frozen=True)
class Job:
    """A subcommand and the names of its options."""

    run: Callable[[JobContext], DataFrame | StreamingQuery | None]
    required: str
    optional: str = ""
    configurable: bool = True

    @property
    def options(self) -> list[str]:
        implied = {
            "imported": "models" in self.required.split(),
            "settings": self.configurable,
        }
        return [
            *self.required.split(),
            *self.optional.split(),
            *[name for name, enabled in implied.items() if enabled],
        ]


def _run_bronze(ctx: JobContext) -> None:
    """Load the CSV feeds into bronze: some months, or the whole history."""
    load_bronze(ctx.options.raw, ctx.mart.bronze, ctx.months, ctx.settings)


def _run_branches(ctx: JobContext) -> None:
    """Load some months of the branches' CSV files, whose columns differ, into bronze."""
    load_branch_deliveries(ctx.options.raw, ctx.mart.bronze, ctx.months, ctx.settings)


def _run_silver(ctx: JobContext) -> None:
    """Clean bronze into silver: some months, or the whole history."""
    load_silver(ctx.mart.bronze, ctx.mart.silver, ctx.months, ctx.settings)


def _run_gold(ctx: JobContext) -> None:
    """Build the feature and label stores: some months, or all that are ready."""
    build_gold(read_silver(ctx.mart.silver), ctx.mart, ctx.months, ctx.settings)


def _run_splits(ctx: JobContext) -> None:
    """Build the model-ready splits from all of silver."""
    build_model_ready(read_silver(ctx.mart.silver), ctx.mart, ctx.settings)


def _run_history(ctx: JobContext) -> None:
    """Run bronze, silver and splits for the whole history."""
    build_history(ctx.options.raw, ctx.mart, ctx.settings, ctx.options.run_id)


def _run_backfill(ctx: JobContext) -> None:
    """Run bronze, silver and gold for a range of months."""
    backfill(ctx.options.raw, ctx.mart, *ctx.span, ctx.settings, ctx.options.run_id)


def _run_train(ctx: JobContext) -> None:
    """Train and store the candidate of each run month."""
    retrain(ctx.mart, ctx.models, ctx.months, ctx.settings, ctx.options.run_id)


def _run_promote(ctx: JobContext) -> None:
    """Decide which model is live in each run month."""
    promote(ctx.models, stored_reports(ctx.mart), ctx.months, ctx.settings)


def _run_registry(ctx: JobContext) -> None:
    """Merge the candidates' cards into the registry: all of them, or as of each run month."""
    update_registry(ctx.models, ctx.months, ctx.settings)


def _run_score(ctx: JobContext) -> None:
    """Score each month's new loans with the live model."""
    score_loans(
        ctx.mart.feature_store.read(),
        ctx.models,
        ctx.mart.predictions,
        ctx.months,
        ctx.settings,
    )


def _run_monitor(ctx: JobContext) -> None:
    """Report on the scores whose labels come in each month."""
    monitor(
        Monitored.in_datamart(ctx.mart),
        ctx.models,
        ctx.mart.reports,
        ctx.months,
        ctx.settings,
    )


def _run_shadow(ctx: JobContext) -> DataFrame:
    """Rate every stored candidate on the matured months after its training."""
    features = ctx.mart.feature_store.read()
    labels = ctx.mart.label_store.read()
    labelled_df = materialize(
        add_lagged_labels(features, labels, ctx.settings.horizon_months), "labelled"
    )
    return evaluate_candidates(labelled_df, ctx.models, ctx.settings)


def _run_late_ledger(ctx: JobContext) -> None:
    """Carry late ledger rows through silver, gold and the reports."""
    refresh_late_ledger(
        ctx.mart, ctx.models, ctx.spark.read.parquet(ctx.options.late), ctx.settings
    )


def _run_lifecycle(ctx: JobContext) -> DataFrame:
    """Run the full monthly cycle for a range of months."""
    return run_lifecycle(
        ctx.options.raw,
        ctx.mart,
        ctx.models,
        *ctx.span,
        ctx.settings,
        ctx.options.run_id,
    )


def _stream_ledger(ctx: JobContext) -> StreamingQuery:
    """Clean ledger files as they arrive."""
    return append_to_silver(ctx.arrivals(LEDGER), ctx.live.ledger, ctx.stream_run)


def _stream_labels(ctx: JobContext) -> StreamingQuery:
    """Keep the ever-overdue labels current as ledger files arrive."""
    return upsert_labels(
        ctx.arrivals(LEDGER), ctx.live.labels, ctx.stream_run, ctx.settings
    )


def _stream_clicks(ctx: JobContext) -> StreamingQuery:
    """Keep the loans' activity current as clickstream files arrive."""
    ledger = ctx.mart.silver.table(LEDGER).read()
    clicks = ctx.arrivals(CLICKSTREAM)
    return update_click_features(
        clicks, ledger, ctx.live.activity, ctx.stream_run, ctx.settings
    )


def _stream_scores(ctx: JobContext) -> StreamingQuery:
    """Score new loans as ledger files arrive."""
    model = ctx.models.load(ctx.models.current_folder())
    feeds = replace(read_silver(ctx.mart.silver), ledger=ctx.arrivals(LEDGER))
    return score_loan_stream(
        feeds, model, ctx.live.predictions, ctx.stream_run, ctx.settings
    )


def _stream_confusion(ctx: JobContext) -> StreamingQuery:
    """Keep the confusion counts current as ledger files arrive."""
    ledger = ctx.arrivals(LEDGER)
    predictions = ctx.mart.predictions.read()
    return update_confusion_metrics(
        ledger, predictions, ctx.live.confusion, ctx.stream_run, ctx.settings
    )


def _stream_drift(ctx: JobContext) -> StreamingQuery:
    """Keep categorical drift current as financials files arrive."""
    baseline = ctx.mart.silver.table(FINANCIALS).read([ctx.options.baseline])
    columns = [
        name for name in ctx.settings.features.categorical if name in baseline.columns
    ]
    financials = ctx.arrivals(FINANCIALS)
    return update_category_drift(
        financials, baseline, columns, ctx.live.drift, ctx.stream_run, ctx.settings
    )


def _run_query(ctx: JobContext) -> DataFrame | None:
    """Run one of the ready-made queries, which use the default settings."""
    result = QUERIES[ctx.options.name](ctx.spark, ctx.options.tables)
    if not ctx.options.output:
        return result
    result.write.parquet(ctx.options.output)
    return None


JOBS = {
    "bronze": Job(_run_bronze, "raw mart", "month through"),
    "branches": Job(_run_branches, "raw mart month", "through"),
    "silver": Job(_run_silver, "mart", "month through"),
    "gold": Job(_run_gold, "mart", "month through"),
    "splits": Job(_run_splits, "mart"),
    "history": Job(_run_history, "raw mart", "run-id"),
    "backfill": Job(_run_backfill, "raw mart month", "through run-id"),
    "train": Job(_run_train, "mart models month", "through run-id"),
    "promote": Job(_run_promote, "mart models month", "through"),
    "registry": Job(_run_registry, "models", "month through"),
    "score": Job(_run_score, "mart models month", "through"),
    "monitor": Job(_run_monitor, "mart models month", "through"),
    "shadow": Job(_run_shadow, "mart models"),
    "late-ledger": Job(_run_late_ledger, "late mart models"),
    "lifecycle": Job(_run_lifecycle, "raw mart models month", "through run-id"),
    "stream-ledger": Job(_stream_ledger, "inbox mart", "format interval"),
    "stream-labels": Job(_stream_labels, "inbox mart", "format interval"),
    "stream-clicks": Job(_stream_clicks, "inbox mart", "format interval"),
    "stream-scores": Job(_stream_scores, "inbox mart models", "format interval"),
    "stream-confusion": Job(_stream_confusion, "inbox mart", "format interval"),
    "stream-drift": Job(_stream_drift, "inbox mart baseline", "format interval"),
    "query": Job(_run_query, "name tables", "output", configurable=False),
}


def parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="riskmill", description="Credit-risk data and model jobs on Spark."
    )
    parser.set_defaults(settings=None, through=None)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        for option in job.options:
            subparser.add_argument(
                f"--{option}",
                required=option in job.required.split(),
                **OPTIONS[option],
            )
    options = parser.parse_args(argv)
    if options.through and not (options.month and options.month <= options.through):
        parser.error("--through needs a --month that is not later")
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session provided by ``spark-submit`` or the Spark configuration."""
    options = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskmill").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"riskmill {options.job}").getOrCreate()
    tune_session(spark)
    result = JOBS[options.job].run(JobContext(spark, options))
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
