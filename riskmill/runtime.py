"""Spark session utilities: shared scratch storage, bounded collects and concurrent actions."""

import os
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import date
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHARED_DIR_ENV_VAR = "RISKMILL_SHARED_DIR"
MAX_CONCURRENT_ACTIONS = 12
MAX_DISTINCT_DATES = 200_000
# Feed and feature rows have 20 to 100 columns. Whole-stage codegen emits one large method for them, which HotSpot
# JIT-compiles late or never. Until then, it runs several times slower than Spark's per-operator generated code.
WIDE_ROW_SETTINGS = {
    "spark.sql.codegen.maxFields": "20",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_open_tables: ContextVar[ExitStack | None] = ContextVar("open_tables", default=None)
_table_options: ContextVar[Mapping[str, str] | None] = ContextVar(
    "table_options", default=None
)


def tune_session(spark: SparkSession) -> None:
    """Apply any ``WIDE_ROW_SETTINGS`` not already set on the session. They affect performance, not results."""
    for key, value in WIDE_ROW_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def warn_if_aqe_disabled(spark: SparkSession) -> None:
    """Warn if adaptive query execution, which splits skewed join keys and date partitions across tasks, is disabled."""
    if spark.conf.get("spark.sql.adaptive.enabled") != "true":
        warnings.warn(
            "spark.sql.adaptive.enabled is off, so a hot key or date will go to a single task.",
            stacklevel=2,
        )


@contextmanager
def under_settings(
    df: DataFrame, default_conf: Mapping[str, str]
) -> Iterator[DataFrame]:
    """Yield ``df`` in a cloned session, applying ``default_conf`` for keys the original session has not set.

    Concurrent jobs in the original session are unaffected.
    """
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    cloned_session = spark.newSession()
    for key, value in {
        **default_conf,
        **spark.conf.getAll,
    }.items() - cloned_session.conf.getAll.items():
        try:
            cloned_session.conf.set(key, value)
        except AnalysisException as error:
            # The session conf includes application-wide settings, which the clone shares and cannot modify.
            if not (error.getCondition() or "").startswith("CANNOT_MODIFY"):
                raise
    df.createGlobalTempView(view_name)
    try:
        yield cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_task_per_file(spark: SparkSession) -> SparkSession:
    """Return a cloned session in which each scan task reads at most one file."""
    with under_settings(spark.range(0), {}) as empty_df:
        cloned_session = empty_df.sparkSession
    cloned_session.conf.set("spark.sql.files.minPartitionNum", 2**31 - 1)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    cloned_session.conf.unset("spark.sql.files.openCostInBytes")
    return cloned_session


def first_row_per_partition(df: DataFrame) -> DataFrame:
    """Return the first row of each partition without scanning the rest.

    ``limit(1)`` plans a per-partition LocalLimit followed by a GlobalLimit that keeps a single row. The DataFrame API
    does not expose LocalLimit, so it is extracted from that logical plan.
    """
    spark = df.sparkSession
    local_limit = df.limit(1)._jdf.logicalPlan().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, local_limit), spark)


def get_shared_dir(spark: SparkSession) -> str:
    """A folder that every executor can reach: the one that the cluster names in ``spark.checkpoint.dir``.

    Where that is unset, it is ``$RISKMILL_SHARED_DIR`` or else a folder in the session's warehouse.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    shared_dir = (
        checkpoint_dir
        or os.environ.get(SHARED_DIR_ENV_VAR)
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_riskmill"
    )
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to the shared directory and read it back.

    This truncates the lineage: steps that reuse the result scan Parquet files, which survive executor loss,
    instead of recomputing upstream joins.
    """
    return _write_and_read_back(new_scratch_path(df.sparkSession, prefix), df)


@contextmanager
def scratch_table(df: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize ``df`` in a temporary directory that is deleted when the context exits."""
    sc = df.sparkSession.sparkContext
    scratch_path = new_scratch_path(df.sparkSession, prefix)
    materialized_df = _write_and_read_back(scratch_path, df)
    try:
        yield materialized_df
    finally:
        hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(scratch_path)
        hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


@contextmanager
def working_tables(options: Mapping[str, str] | None = None) -> Iterator[None]:
    """Open a scope that deletes, on exit, each ``working_table`` the current thread created within it.

    Results must be persisted elsewhere. The thread's scratch tables in this scope use the Parquet write ``options``.
    """
    with ExitStack() as stack:
        stack.callback(_open_tables.reset, _open_tables.set(stack))
        stack.callback(_table_options.reset, _table_options.set(options))
        yield


def working_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize an intermediate result, to be deleted when the enclosing ``working_tables`` scope, if any, exits."""
    stack = _open_tables.get()
    return (
        stack.enter_context(scratch_table(df, prefix))
        if stack
        else materialize(df, prefix)
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}.")
    return rows


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Return the sorted, distinct non-null values of a date column. Date cardinality is low enough to collect."""
    dates_df = df.select(date_column).dropna().distinct()
    return sorted(
        row[0]
        for row in collect_bounded(dates_df, MAX_DISTINCT_DATES, "distinct dates")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the plan as a local relation, so the optimizer knows its row count."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema)


def create_date_df(
    spark: SparkSession, dates: Iterable[date], column_name: str
) -> DataFrame:
    """Create a single-column DataFrame from the given dates."""
    return create_local_df(spark, zip(dates), f"{column_name} date")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_local_df(spark, [], schema)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently, so short stages do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the given actions with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def _write_and_read_back(path: str, df: DataFrame) -> DataFrame:
    df.write.mode("errorifexists").options(**(_table_options.get() or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
