"""Incrementally update click features from the streaming clickstream feed."""

from datetime import MAXYEAR

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskmill.feeds import LOAN_KEY
from riskmill.functions.dates import month_start
from riskmill.functions.sql import quoted
from riskmill.months import add_months
from riskmill.operators.features import click_window, distinct_loans
from riskmill.operators.joins import semi_join
from riskmill.runtime import collect_distinct_dates, working_table, working_tables
from riskmill.settings import DEFAULTS, Settings
from riskmill.sources.tables import Table
from riskmill.streaming.arrivals import StreamConfig
from riskmill.streaming.merge import MergedTable


def update_click_features(
    clicks: DataFrame,
    ledger: DataFrame,
    activity: MergedTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Maintain click averages and sums for each loan in a static ledger, in a table partitioned by ``start_month``.

    The ledger is read once at stream startup, and its loans are stored partitioned by start month. Each micro-batch
    reads only the partitions its clicks can affect, filters to its customers' loans, and merges in its sums and counts.
    """
    window = click_window(settings.features)
    start_month = month_start("loan_start_date")
    loans = Table(activity.spark, f"{run.checkpoint}/loans", "start_month")
    loans.replace_all(distinct_loans(ledger).withColumn("start_month", start_month))

    @working_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        click_months = [
            month
            for month in collect_distinct_dates(batch_df, month_start("snapshot_date"))
            if month.year < MAXYEAR
        ]
        affected_months = {
            add_months(month, offset)
            for month in click_months
            for offset in range(window.months + 1)
        }
        affected_loans = semi_join(
            loans.read(affected_months).select(*LOAN_KEY),
            batch_df.select("customer_id"),
        )
        totals = window.totals(working_table(affected_loans, "loans"), batch_df)
        activity.merge(totals.withColumn("start_month", start_month), batch_id)

    sum_column_types = {
        "click_rows": "bigint",
        **dict.fromkeys(window.sums, "double"),
        **dict.fromkeys(window.counts, "bigint"),
    }
    columns_ddl = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in sum_column_types.items()
    )
    schema = StructType.fromDDL(
        f"customer_id string, loan_start_date date, {columns_ddl}, start_month date"
    )
    select_exprs = [*LOAN_KEY, "click_rows", *window.averages_and_sums(), "start_month"]
    activity.declare(schema, dict.fromkeys(sum_column_types, "sum"), select_exprs)
    return run.start(clicks.writeStream.foreachBatch(process_batch))
