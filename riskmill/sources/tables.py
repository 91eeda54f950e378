"""Tables stored as plain Parquet or JSON directories that any Spark job can read."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmill.functions.dates import in_dates
from riskmill.functions.sql import quoted
from riskmill.runtime import create_empty_df, warn_if_aqe_disabled, under_settings
from riskmill.sources.files import Folder

SCHEMA_FILE = "_schema.json"
MAX_OPEN_FILES = 64
SMALL_SOURCE_BYTES = 16 * 2**20
PROBED_ROWS = 10_000
CODEC_SETTING = "spark.sql.parquet.compression.codec"


def needs_rebalance(
    df: DataFrame, source_path: str, partition_column: str = "snapshot_date"
) -> bool:
    """Estimate whether writing ``df``, read from ``source_path``, without a shuffle would create many small files.

    True if the source is small or its first rows have many distinct ``partition_column`` values. Otherwise a shuffle
    would cost several times the table's size for no benefit. This heuristic affects file layout only, never the data.
    """
    if Folder(df.sparkSession, source_path).size() <= SMALL_SOURCE_BYTES:
        return True
    return (
        len(set(df.selectExpr(f"hash({quoted(partition_column)})").take(PROBED_ROWS)))
        > MAX_OPEN_FILES
    )


class Table:
    """A file-based table partitioned by ``partition_column``.

    The schema is stored in a sidecar file. This keeps empty tables readable and avoids reading Parquet footers
    when opening a large table, even if later partitions have added columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str = "snapshot_date",
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_column = partition_column
        self.file_format = file_format
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._folder.exists()

    def has_partitions(self) -> bool:
        """Return whether any partition has been written."""
        return bool(self._folder.matching(f"{self.partition_column}=*"))

    def read(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. Columns missing from a partition are null."""
        reader = self.spark.read.format(self.file_format)
        if schema := self.stored_schema():
            df = (
                reader.schema(schema).load(self.path).select(*map(quoted, schema.names))
            )
        else:
            df = reader.load(self.path)
        return (
            df if dates is None else df.filter(in_dates(self.partition_column, dates))
        )

    def read_or_empty(self, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if the table does not exist yet."""
        return self.read() if self.exists() else create_empty_df(self.spark, schema)

    def replace_all(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the entire table with ``df``.

        Rebalancing splits large partitions across tasks and writes each small one as a single file. The shuffle is
        unnecessary if there are few partitions or ``df`` comes directly from an identically partitioned table.
        Without it, each task keeps one writer open per output partition, which also avoids sorting and spilling.
        """
        self._write(df, "static", rebalance)
        self.declare(df.schema)

    def replace_partitions(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self.declare(df.schema)
        self._write(df, "dynamic", rebalance)

    def replace_among(
        self,
        df: DataFrame,
        partition_values: Sequence[date | str],
        rebalance: bool = True,
    ) -> list[date | str]:
        """Run ``replace_partitions`` and return the ``partition_values`` that received rows."""
        old_files = list(map(self._a_file_of, partition_values))
        self.replace_partitions(df, rebalance)
        return [
            value
            for value, old_file in zip(partition_values, old_files)
            if self._a_file_of(value) != old_file
        ]

    def rebuild(
        self, df: DataFrame, partition_values: Sequence[date | str]
    ) -> list[date | str]:
        """Like ``replace_among``, but also truncate any partition in ``partition_values`` that received no rows."""
        written_partitions = self.replace_among(df, partition_values)
        for value in partition_values:
            if value not in written_partitions and self._a_file_of(value):
                empty_df = create_empty_df(
                    self.spark, df.drop(self.partition_column).schema
                )
                empty_df.write.format(self.file_format).mode("overwrite").save(
                    f"{self.path}/{self._partition(value)}"
                )
        return written_partitions

    def stored_schema(self) -> StructType | None:
        """Return the schema from the sidecar file, or None if no schema has been declared."""
        schema_json = self._folder.read_text(SCHEMA_FILE)
        return StructType.fromJson(json.loads(schema_json)) if schema_json else None

    def declare(self, schema: StructType | str) -> None:
        """Add new columns to the table schema. Reject type changes, which would make existing files unreadable."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        existing_schema = self.stored_schema() or StructType()
        existing_types = {
            column.name.lower(): column.dataType.simpleString()
            for column in existing_schema
        }
        for column in schema:
            new_type = column.dataType.simpleString()
            if (
                existing_type := existing_types.get(column.name.lower(), new_type)
            ) != new_type:
                raise TypeError(
                    f"{self.path} holds {column.name}:{existing_type}, not {new_type}."
                )
        if new_columns := [
            column for column in schema if column.name.lower() not in existing_types
        ]:
            self._folder.write_text(
                SCHEMA_FILE, StructType([*existing_schema, *new_columns]).json()
            )

    def _write(self, df: DataFrame, overwrite_mode: str, rebalance: bool) -> None:
        warn_if_aqe_disabled(self.spark)
        if rebalance:
            self._save(df.hint("rebalance", self.partition_column), overwrite_mode)
        else:
            with under_settings(
                df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
            ) as unsorted_df:
                self._save(unsorted_df, overwrite_mode)

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        (
            df.write.format(self.file_format)
            .mode("overwrite")
            .options(
                partitionOverwriteMode=overwrite_mode,
                ignoreNullFields=False,
                **self._compression(),
            )
            .partitionBy(self.partition_column)
            .save(self.path)
        )

    def _compression(self) -> dict[str, str]:
        """Use Zstandard for Parquet unless the session sets a codec, as every layer stores a full copy of the data."""
        return (
            {"compression": self.spark.conf.get(CODEC_SETTING, "zstd")}
            if self.file_format == "parquet"
            else {}
        )

    def _partition(self, value: date | str) -> str:
        return f"{self.partition_column}={value}"

    def _a_file_of(self, value: date | str) -> str | None:
        """Return the partition's first data file, if any. Names are unique per write, so this detects overwrites."""
        return self._folder.first_matching(f"{self._partition(value)}/part-*")


class ObservedTable(Table):
    """A table that computes ``aggregate`` during each write and exposes the latest result as ``observed``."""

    def __init__(self, table: Table, aggregate: Column):
        super().__init__(
            table.spark, table.path, table.partition_column, table.file_format
        )
        self.observed = None
        self._table = table
        self._aggregate = aggregate

    def _save(self, df: DataFrame, overwrite_mode: str) -> None:
        # Spark reports observed metrics only to the session that runs the write, which may be a clone of the caller's.
        observation = Observation()
        self._table._save(
            df.observe(observation, self._aggregate.alias("value")), overwrite_mode
        )
        self.observed = observation.get["value"]


@dataclass(frozen=True)
class Layer:
    """A directory of tables, each stored under its name followed by ``suffix``."""

    spark: SparkSession
    path: str
    suffix: str = ""

    def table(
        self,
        name: str,
        partition_column: str = "snapshot_date",
        file_format: str = "parquet",
    ) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(
            self.spark,
            f"{self.path}/{name}{self.suffix}",
            partition_column,
            file_format,
        )


class Datamart:
    """Medallion table layout: raw data in bronze, cleaned data in silver and model data in gold."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.bronze = Layer(spark, f"{path}/bronze")
        self.silver = Layer(spark, f"{path}/silver")
        self.gold = Layer(spark, f"{path}/gold")
        self.feature_store = self.gold.table("feature_store")
        self.label_store = self.gold.table("label_store")
        self.split_features = self.gold.table("split_features", "split")
        self.split_labels = self.gold.table("split_labels", "split")
        self.unknown_loan_types = self.gold.table("unknown_loan_types", "first_seen")
        self.predictions = self.gold.table("predictions")
        self.reports = self.gold.table("monitoring_reports", "report_month", "json")
