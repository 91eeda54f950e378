"""Check that streaming output matches the batch SQL regardless of input file boundaries or restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskmill.feeds import CLICKSTREAM, FEEDS, FINANCIALS, LEDGER
from riskmill.operators.cards import DEPLOYED_FOLDER
from riskmill.queries import streams_sql
from riskmill.queries.data import BASELINE_MONTH, LATE_LEDGER, PREDICTIONS, LendingData
from riskmill.queries.drift import CATEGORICAL
from riskmill.sources.tables import Table
from riskmill.streaming.arrivals import StreamConfig, read_feed_stream
from riskmill.streaming.clicks import update_click_features
from riskmill.streaming.ledger import append_to_silver, upsert_labels
from riskmill.streaming.merge import MergedTable, get_segment_ranges
from riskmill.streaming.monitoring import (
    update_category_drift,
    update_confusion_metrics,
)
from riskmill.streaming.scoring import score_loan_stream
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    create_df,
    open_tables,
    values,
)

SUMS_SCHEMA = "snapshot_date date, n bigint"
JANUARY, FEBRUARY = day("2024-01"), day("2024-02")


@pytest.fixture
def data(spark, awkward_dir):
    return LendingData(spark, awkward_dir)


@pytest.fixture
def check_stream(spark, awkward_dir, tmp_path):
    """Stream the shuffled rows as three files and compare the output with the batch SQL.

    Simulates a crash after the second micro-batch is written but before it is committed.
    """

    def check(
        start_stream,
        table: Table | MergedTable,
        expected_sql: str,
        feed: str,
        *extra_tables: str,
    ) -> None:
        source_tables = [
            pq.read_table(Path(awkward_dir) / f"{name}.parquet")
            for name in (feed, *extra_tables)
        ]
        rows = pa.concat_tables(
            source.select(list(FEEDS[feed].columns)) for source in source_tables
        )
        input_dir = tmp_path / "inbox"
        config = StreamConfig(str(tmp_path / "checkpoint"))
        rows_per_file = len(rows) // 3 + 1
        input_dir.mkdir()

        def write_and_process_file(file_index: int) -> None:
            pq.write_table(
                rows.slice(file_index * rows_per_file, rows_per_file),
                input_dir / f"{file_index}.parquet",
            )
            start_stream(
                read_feed_stream(spark, str(input_dir), FEEDS[feed], files_per_batch=1),
                table,
                config,
            ).awaitTermination()

        write_and_process_file(0)
        write_and_process_file(1)
        for commit_file in (tmp_path / "checkpoint/progress/commits").glob("*1*"):
            commit_file.unlink()
        write_and_process_file(2)
        assert_matches_sql(
            table.read().select(open_tables(awkward_dir).sql(expected_sql).columns),
            expected_sql,
            awkward_dir,
        )

    return check


def test_silver_ledger(data, check_stream):
    check_stream(
        append_to_silver, data.live.ledger, streams_sql.STREAM_SILVER_LEDGER, LEDGER
    )


def test_labels(data, check_stream):
    check_stream(
        upsert_labels,
        data.live.labels,
        streams_sql.STREAM_LABEL_UPSERT,
        LEDGER,
        LATE_LEDGER,
    )


def test_click_features(data, check_stream):
    def start_stream(clicks_df, table, config):
        return update_click_features(clicks_df, data.raw(LEDGER), table, config)

    check_stream(
        start_stream, data.live.activity, streams_sql.STREAM_CLICK_FEATURES, CLICKSTREAM
    )


def test_scoring(data, check_stream):
    def start_stream(ledger_df, table, config):
        return score_loan_stream(
            replace(data.feeds, ledger=ledger_df),
            data.models.load(DEPLOYED_FOLDER),
            table,
            config,
        )

    check_stream(
        start_stream, data.live.predictions, streams_sql.STREAM_LOAN_SCORING, LEDGER
    )


def test_confusion_metrics(data, check_stream):
    def start_stream(ledger_df, table, config):
        return update_confusion_metrics(ledger_df, data.raw(PREDICTIONS), table, config)

    check_stream(
        start_stream, data.live.confusion, streams_sql.STREAM_CONFUSION_COUNTS, LEDGER
    )


def test_category_drift(data, check_stream):
    def start_stream(financials_df, table, config):
        baseline_df = data.financial_figures().filter(
            F.col("snapshot_date") == BASELINE_MONTH
        )
        return update_category_drift(
            financials_df, baseline_df, CATEGORICAL, table, config
        )

    check_stream(
        start_stream, data.live.drift, streams_sql.STREAM_CATEGORY_DRIFT, FINANCIALS
    )


def test_processing_time_trigger_picks_up_new_files(spark, data, tmp_path):
    input_dir = tmp_path / "inbox"
    labels_table = data.live.labels
    input_dir.mkdir()
    config = StreamConfig(str(tmp_path / "checkpoint"), interval="1 second")
    query = upsert_labels(
        read_feed_stream(spark, str(input_dir), FEEDS[LEDGER]), labels_table, config
    )
    try:
        for expected_flag, overdue_amt in enumerate([0.0, 9.0]):
            row = {
                "customer_id": "A",
                "loan_start_date": day("2024-01"),
                "overdue_amt": overdue_amt,
            }
            pq.write_table(
                create_arrow_table([row], FEEDS[LEDGER].schema),
                tmp_path / f"{expected_flag}.parquet",
            )
            (input_dir / f"{expected_flag}.parquet").hardlink_to(
                tmp_path / f"{expected_flag}.parquet"
            )
            query.processAllAvailable()
            assert values(labels_table.read(), "default_flag") == [expected_flag]
    finally:
        query.stop()


@pytest.fixture
def sums(spark, tmp_path):
    """Return a table that sums ``n`` by month and a function that merges a batch into it."""
    table = MergedTable(spark, tmp_path / "sums")
    table.declare(create_df(spark, [], SUMS_SCHEMA).schema, {"n": "sum"})
    return table, lambda batch_id, *rows: table.merge(
        create_df(spark, rows, SUMS_SCHEMA), batch_id
    )


def test_merge_is_idempotent_after_partial_failure_or_replay(sums, tmp_path):
    table, merge_batch = sums
    merge_batch(0, (JANUARY, 1), (FEBRUARY, 5))
    merge_batch(1, (JANUARY, 2))
    for batch_file in [
        *tmp_path.glob("sums/segments/1-2/*/*.parquet"),
        *tmp_path.glob("sums/*_committed_1*"),
    ]:
        batch_file.unlink()
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 5)])
    for _ in range(2):
        merge_batch(1, (JANUARY, 2))
    assert_same_rows(table.read(), [(JANUARY, 3), (FEBRUARY, 5)])
    with pytest.raises(ValueError, match="another checkpoint"):
        merge_batch(0, (JANUARY, 2))


def test_segments_are_compacted_and_earlier_snapshots_remain_readable(sums):
    table, merge_batch = sums
    for batch_id in range(10):
        merge_batch(batch_id, (JANUARY, batch_id))
    assert [values(table.read(before_batch=end), "n") for end in (0, 7, 8, None)] == [
        [],
        [21],
        [28],
        [45],
    ]
    assert len(table.read().inputFiles()) == 3
    assert get_segment_ranges(74) == [
        range(0, 64),
        range(64, 72),
        range(72, 73),
        range(73, 74),
    ]


def test_small_batch_writes_incrementally_without_rereading_ledger(
    spark, data, awkward_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    ledger_path = tmp_path / "ledger.parquet"
    activity_table = data.live.activity
    input_dir.mkdir()
    pq.write_table(
        pq.read_table(f"{awkward_dir}/{CLICKSTREAM}.parquet"), input_dir / "all.parquet"
    )
    loans = [{"customer_id": f"C{i}", "loan_start_date": FEBRUARY} for i in range(14)]
    pq.write_table(create_arrow_table(loans, FEEDS[LEDGER].schema), ledger_path)
    clicks_df = read_feed_stream(spark, str(input_dir), FEEDS[CLICKSTREAM])
    config = StreamConfig(str(tmp_path / "run"), "1 second")
    query = update_click_features(
        clicks_df, spark.read.parquet(str(ledger_path)), activity_table, config
    )
    try:
        query.processAllAvailable()
        initial_files = set(activity_table.read().inputFiles())
        ledger_path.unlink()
        click = {"customer_id": "C1", "snapshot_date": JANUARY}
        pq.write_table(
            create_arrow_table([click], FEEDS[CLICKSTREAM].schema),
            tmp_path / "one.parquet",
        )
        (input_dir / "one.parquet").hardlink_to(tmp_path / "one.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    (new_file,) = set(activity_table.read().inputFiles()) ^ initial_files
    assert values(spark.read.parquet(new_file), "customer_id") == ["C1"]
