"""Tests for query plan properties that affect performance on a large cluster."""

import re
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from riskmill.operators import joins
from riskmill.operators.joins import detect_hot_keys, skew_safe_join
from riskmill.operators.metrics import rank_metrics
from riskmill.operators.ordering import exact_quantiles
from riskmill.queries.data import LendingData
from riskmill.runtime import materialize, scratch_table, get_shared_dir, tune_session
from tests.support import day, physical_plan, values

AUTO_BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def configured(spark, conf: dict[str, str]):
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def get_final_plan(df) -> str:
    df.collect()
    return physical_plan(df).split("== Initial Plan ==")[0]


def test_detects_hot_key_with_one_third_of_rows(spark):
    df = spark.range(600_000).selectExpr(
        "case id % 3 when 0 then 'broker' when 1 then string(id) end as k"
    )
    assert values(detect_hot_keys(df, "k"), "k") == ["broker"]


def test_skew_safe_join_splits_hot_key_across_tasks(spark):
    skew_conf = {
        **AUTO_BROADCAST_DISABLED_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as k", "sha1(string(id)) as text"
    )
    with configured(spark, skew_conf):
        joined_df = (
            skew_safe_join(df, df.groupBy("k").count(), ["k"])
            .groupBy("k")
            .agg(F.max("count"), F.max("text"))
        )
        assert "skew=true" in get_final_plan(joined_df)


def test_number_of_hot_keys_is_not_capped(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_SHARE", 1.0)
    monkeypatch.setattr(joins, "BUSY_ROWS", 2)
    assert (
        detect_hot_keys(spark.range(6_000).selectExpr("id % 3000 as k"), "k").count()
        == 3_000
    )


def test_unused_feature_columns_are_pruned(spark, awkward_dir):
    features_df = LendingData(spark, awkward_dir).features([day("2024-06")])
    schemas = "".join(
        re.findall(r"ReadSchema: .*", physical_plan(features_df.select("avg_fe_4_l3m")))
    )
    assert (
        "fe_4:" in schemas
        and "fe_5:" not in schemas
        and "balance" not in schemas.replace("monthly_balance", "")
    )


def test_exact_statistics_scan_input_once(spark):
    df = materialize(
        spark.range(5_000).selectExpr(
            "sin(id) as prediction_score", "int(id % 2) as label"
        ),
        "scores",
    )
    assert (
        get_final_plan(exact_quantiles(df, ["prediction_score"], 10)).count(
            "Scan parquet"
        )
        == 1
    )
    assert get_final_plan(rank_metrics(df)).count("Scan parquet") == 1


def test_shared_dir_prefers_checkpoint_dir_then_env_var_then_warehouse(
    spark, monkeypatch
):
    monkeypatch.setenv("RISKMILL_SHARED_DIR", "hdfs:///scratch/")
    stub_context = SimpleNamespace(getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:///warehouse"}, sparkContext=stub_context
    )
    assert (get_shared_dir(spark), get_shared_dir(stub_session)) == (
        spark.conf.get("spark.checkpoint.dir"),
        "hdfs:///scratch",
    )
    monkeypatch.delenv("RISKMILL_SHARED_DIR")
    assert get_shared_dir(stub_session) == "hdfs:///warehouse/_riskmill"


def test_skew_safe_join_warns_when_aqe_is_disabled(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        UserWarning, match="hot key"
    ):
        skew_safe_join(spark.range(1), spark.range(1), ["id"])


def test_scratch_table_deletes_only_its_own_directory(spark):
    materialized_df = materialize(spark.range(3), "probe")
    with scratch_table(spark.range(5), "probe") as scratch_df:
        assert (
            scratch_df.count() == 5
            and len(list(Path(get_shared_dir(spark)).glob("probe-*"))) == 2
        )
    assert (
        materialized_df.count() == 3
        and len(list(Path(get_shared_dir(spark)).glob("probe-*"))) == 1
    )


def test_tune_session_preserves_explicit_conf(spark):
    with configured(spark, {"spark.sql.codegen.maxFields": "77"}):
        tune_session(spark)
        assert spark.conf.get("spark.sql.codegen.maxFields") == "77"
    tune_session(spark)
