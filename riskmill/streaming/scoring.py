"""Score each new loan as soon as its origination row arrives in the ledger stream."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskmill.feeds import LOAN_KEY
from riskmill.models.model import PREDICTION_SCHEMA, Model
from riskmill.operators.features import (
    CleanFeeds,
    distinct_loans,
    is_new_loan,
    new_loan_features,
)
from riskmill.operators.joins import semi_join
from riskmill.plans.gold import get_ready_months
from riskmill.runtime import collect_distinct_dates, working_tables
from riskmill.settings import DEFAULTS, Settings
from riskmill.streaming.arrivals import StreamConfig
from riskmill.streaming.merge import MergedTable


def score_loan_stream(
    feeds: CleanFeeds,
    model: Model,
    predictions: MergedTable,
    run: StreamConfig,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Append one prediction per loan, even if its origination row is duplicated. ``feeds.ledger`` is the input stream.

    The caller loads the model, so missing artifacts fail before the stream starts. Each micro-batch reads only the
    months its loans need from the other feeds. The output is append-only: loans are never rescored.
    """
    start_date = F.col("loan_start_date")
    is_origination = (
        is_new_loan()
        & (start_date >= settings.deployment_date)
        & (F.dayofmonth(start_date) == 1)
    )

    @working_tables()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        loans = distinct_loans(batch_df)
        months = get_ready_months(
            feeds, collect_distinct_dates(batch_df, start_date), settings
        )
        if batch_id:
            scored_loans = predictions.read(months, before_batch=batch_id).select(
                *LOAN_KEY
            )
            loans = loans.join(semi_join(scored_loans, loans), LOAN_KEY, "left_anti")
        unscored_feeds = replace(
            feeds, ledger=loans.withColumn("snapshot_date", start_date)
        )
        predictions.merge(
            model.predict(new_loan_features(unscored_feeds, months, settings.features)),
            batch_id,
        )

    predictions.declare(StructType.fromDDL(PREDICTION_SCHEMA), combine={})
    return run.start(
        feeds.ledger.filter(is_origination)
        .select(*LOAN_KEY)
        .writeStream.foreachBatch(score_batch)
    )
