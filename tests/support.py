"""Test helpers for comparing results and building small input datasets."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmill.feeds import FEEDS
from riskmill.operators.cleaning import clean


def day(text: str) -> date:
    """Parse a date such as "2024-03-15". A year-month such as "2024-03" resolves to the first of the month."""
    return date.fromisoformat(text if len(text) == 10 else f"{text}-01")


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become nulls."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def clean_feed(spark: SparkSession, feed_name: str, rows: Iterable[dict]) -> DataFrame:
    return clean(
        create_df(spark, rows, FEEDS[feed_name].schema), FEEDS[feed_name].cleaning
    )


def values(df: DataFrame, column: str) -> list:
    return [row[0] for row in df.select(column).collect()]


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def records(sql: str, data_dir: str) -> list[dict]:
    result = open_tables(data_dir).sql(sql)
    columns = result.columns
    return [dict(zip(columns, row)) for row in result.fetchall()]


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. This is the final plan if the DataFrame has been collected."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = open_tables(data_dir).sql(sql)
    assert result_df.columns == expected.columns
    try:
        assert_same_rows(result_df, expected.fetchall())
    except AssertionError as error:
        error.add_note(f"The tables are in {data_dir}.")
        raise


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\n{actual_row} is not\n{expected_row}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    row_tuples = map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows)
    return sorted(
        row_tuples, key=lambda row: (_to_sort_key(row, 0), _to_sort_key(row, 7))
    )


def _to_sort_key(value, float_digits: int) -> str:
    if isinstance(value, (list, tuple)):
        return "[" + ",".join(_to_sort_key(item, float_digits) for item in value) + "]"
    if isinstance(value, float):
        return f"{value + 0.0:.{float_digits}g}" if float_digits else ""
    return repr(value)


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-13) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return actual == wanted and isinstance(actual, float) == isinstance(wanted, float)
