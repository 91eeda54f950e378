"""Tests for writing large sources directly from the scan tasks, without a shuffle or sort."""

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from riskmill.feeds import CLICKSTREAM, FEEDS
from riskmill.runtime import under_settings
from riskmill.sources import tables
from riskmill.sources.tables import Layer, needs_rebalance
from tests.support import assert_same_rows, day
from tests.test_scale import configured

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def direct_writes(monkeypatch) -> list[str]:
    """Treat every source as large and record the paths written without a rebalance or sort."""
    original_save, paths = DataFrameWriter.save, []

    def save_spy(writer, path):
        plan = writer._df._jdf.queryExecution().analyzed().toString()
        if (
            "Rebalance" not in plan
            and writer._df.sparkSession.conf.get(MAX_CONCURRENT_WRITERS_KEY) != "0"
        ):
            paths.append(path)
        original_save(writer, path)

    monkeypatch.setattr(tables, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return paths


def write_monthly_source(spark, source_dir, num_months: int):
    df = spark.range(900, numPartitions=2).selectExpr(
        "string(id) as customer_id",
        f"add_months(date'2024-01-01', nullif(int(id % {num_months}), 2)) as snapshot_date",
    )
    df.write.csv(
        str(source_dir / FEEDS[CLICKSTREAM].file_name), header=True, compression="gzip"
    )
    return df


def test_rebalances_sources_that_are_small_or_span_many_dates(
    spark, tmp_path, monkeypatch
):
    few_dates_df = write_monthly_source(spark, tmp_path / "few", 4)
    many_dates_df = write_monthly_source(spark, tmp_path / "many", 100)
    assert needs_rebalance(few_dates_df, str(tmp_path / "few"))
    monkeypatch.setattr(tables, "SMALL_SOURCE_BYTES", 0)
    assert needs_rebalance(
        many_dates_df, str(tmp_path / "many")
    ) and not needs_rebalance(few_dates_df, str(tmp_path / "few"))


def test_write_conf_does_not_override_or_leak_into_session_conf(spark):
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    write_conf = {batch_size_key: "5", MAX_CONCURRENT_WRITERS_KEY: "9"}
    with configured(spark, {batch_size_key: "77"}), under_settings(
        spark.range(3), write_conf
    ) as df:
        assert df.count() == 3 and list(map(df.sparkSession.conf.get, write_conf)) == [
            "77",
            "9",
        ]
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert not spark.catalog.listTables("global_temp", "rows_*")
    assert spark.getActiveSession().conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"


def test_session_with_application_level_conf_can_be_cloned(spark):
    session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.driver.memory": "77g"},
    )
    with under_settings(session.range(3), {MAX_CONCURRENT_WRITERS_KEY: "9"}) as df:
        assert df.count() == 3


@pytest.mark.parametrize("rebalance", [False, True])
def test_tables_use_zstd_compression_unless_session_sets_codec(
    spark, tmp_path, rebalance
):
    df = spark.range(100).selectExpr("id", "date'2024-01-01' as snapshot_date")
    for codec, conf in {
        "zstd": {},
        "snappy": {"spark.sql.parquet.compression.codec": "snappy"},
    }.items():
        table = Layer(spark, str(tmp_path)).table(codec)
        with configured(spark, conf):
            table.replace_all(df, rebalance)
        assert {
            file.suffixes[-2] for file in (tmp_path / codec).rglob("*.parquet")
        } == {f".{codec}"}
        assert_same_rows(table.read(), df)
