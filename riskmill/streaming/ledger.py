"""Incrementally update tables from the ledger feed. ``ledger`` is a streaming DataFrame from ``read_feed_stream``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskmill.functions.dates import month_start
from riskmill.operators.labels import summarize_overdue_history
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Table
from riskmill.streaming.arrivals import StreamConfig
from riskmill.streaming.merge import MergedTable


def append_to_silver(
    ledger: DataFrame, silver: Table, run: StreamConfig
) -> StreamingQuery:
    """Append cleaned rows to a silver table. This stream must be the table's only writer.

    Spark's file sink commits each batch's files to a metadata log used by readers, so restarts expose no duplicates.
    """
    silver.declare(ledger.schema)
    rebalanced_df = ledger.hint("rebalance", silver.partition_column)
    writer = rebalanced_df.writeStream.format("parquet").partitionBy(
        silver.partition_column
    )
    return run.start(writer.option("path", silver.path))


def upsert_labels(
    ledger: DataFrame,
    labels: MergedTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Upsert each loan's ever-overdue label into a table partitioned by ``start_month``."""

    def build_label_updates(df: DataFrame) -> DataFrame:
        history = summarize_overdue_history(df, settings.history.warmup_end)
        return history.withColumn("start_month", month_start("loan_start_date"))

    aggregations = {
        "default_flag": "max",
        "first_overdue_date": "min",
        "last_snapshot_date": "max",
    }
    labels.declare(build_label_updates(ledger).schema, aggregations)
    return run.start(
        ledger.writeStream.foreachBatch(
            lambda batch_df, batch_id: labels.merge(
                build_label_updates(batch_df), batch_id
            )
        )
    )
