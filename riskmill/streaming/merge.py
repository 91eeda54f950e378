"""Tables that merge each micro-batch exactly once, at a cost proportional to the batch size.

Late rows must never be dropped, so a watermark could never evict a loan from a state store. Running aggregates are
therefore stored in the table itself, as segments that are merged on read:

    segments/<first>-<end>/    changes from batches in [first, end), one row per key

Each batch writes a new segment without modifying existing ones. Every eighth batch compacts the last eight, every 64th
the last 64, and so on. Both the rewrites per row and the segments per read therefore grow logarithmically. The active
segments are determined by the batch count alone. Superseded segments remain available to in-flight readers until a
retention policy removes them.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmill.functions.sql import quoted
from riskmill.operators.joins import union_by_name
from riskmill.runtime import create_empty_df
from riskmill.sources.files import Folder
from riskmill.sources.tables import Datamart, Layer, Table

FAN_IN = 8
DEFINITION_FILE = "_definition.json"


def get_segment_ranges(num_batches: int) -> list[range]:
    """Return the batch ID range of each active segment after ``num_batches`` batches, longest first."""
    ranges, end, length = [], num_batches, 1
    while end:
        if end % (length * FAN_IN):
            ranges.append(range(end - length, end))
            end -= length
        else:
            length *= FAN_IN
    return ranges[::-1]


class MergedTable:
    """A merge-on-read table written by a single stream, with segments partitioned by ``partition_column``."""

    def __init__(
        self, spark: SparkSession, path: str, partition_column: str = "snapshot_date"
    ):
        self.spark = spark
        self.path = str(path)
        self.partition_column = partition_column
        self._folder = Folder(spark, path)

    def declare(
        self,
        schema: StructType,
        combine: Mapping[str, str],
        select_exprs: Sequence[str] = ("*",),
    ) -> None:
        """Persist the table definition for readers.

        ``combine`` maps each value column to an aggregate function, such as "sum"; the other columns form the key. If
        it is empty, the table is append-only. ``select_exprs`` are SQL expressions that ``read`` applies after merging.
        """
        definition = {
            "schema": schema.jsonValue(),
            "combine": dict(combine),
            "shown": list(select_exprs),
        }
        self._folder.write_text(DEFINITION_FILE, json.dumps(definition))

    def batches(self) -> int:
        """Return the committed batch count. Two commit markers alternate, so a partial write corrupts only one."""
        return max(
            int(self._folder.read_text(f"_committed_{slot}") or 0) for slot in (0, 1)
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        """Merge a batch with one row per key. Skip it if Spark is replaying the last committed batch."""
        if batch_id + 1 == (num_committed := self.batches()):
            return
        if batch_id != num_committed:
            raise ValueError(
                f"{self.path} holds {num_committed} batches, so batch {batch_id} is from another checkpoint."
            )
        new_range = get_segment_ranges(batch_id + 1)[-1]
        dfs_to_compact = [
            self._segment(old_range).read()
            for old_range in get_segment_ranges(batch_id)
            if old_range.start in new_range
        ]
        self._segment(new_range).replace_all(
            self._combined([updates_df, *dfs_to_compact])
        )
        self._folder.write_text(f"_committed_{batch_id % 2}", str(batch_id + 1))

    def read(
        self, dates: Iterable[date] | None = None, before_batch: int | None = None
    ) -> DataFrame:
        """Return one row per key, optionally limited to the ``dates`` partitions or batches before ``before_batch``."""
        definition = self._definition()
        partition_dates = None if dates is None else list(dates)
        batch_ranges = get_segment_ranges(
            self.batches() if before_batch is None else before_batch
        )
        segment_dfs = [
            self._segment(batch_range).read(partition_dates)
            for batch_range in batch_ranges
        ]
        schema = StructType.fromJson(definition["schema"])
        df = (
            self._combined(segment_dfs)
            if segment_dfs
            else create_empty_df(self.spark, schema)
        )
        return df.select(*map(quoted, schema.names)).selectExpr(*definition["shown"])

    def _combined(self, dfs: Sequence[DataFrame]) -> DataFrame:
        df = union_by_name(dfs)
        aggregations = self._definition()["combine"]
        if len(dfs) == 1 or not aggregations:
            return df
        agg_exprs = [
            F.expr(f"{function}({quoted(name)}) as {quoted(name)}")
            for name, function in aggregations.items()
        ]
        return df.groupBy(
            *[quoted(name) for name in df.columns if name not in aggregations]
        ).agg(*agg_exprs)

    def _definition(self) -> dict:
        if not (text := self._folder.read_text(DEFINITION_FILE)):
            raise FileNotFoundError(f"No stream has written {self.path} yet.")
        return json.loads(text)

    def _segment(self, batch_range: range) -> Table:
        return Table(
            self.spark,
            f"{self.path}/segments/{batch_range.start}-{batch_range.stop}",
            self.partition_column,
        )


class LiveTables:
    """A datamart's streaming tables, stored separately under ``live`` so that each table has a single writer."""

    def __init__(self, mart: Datamart):
        live = Layer(mart.spark, f"{mart.path}/live")
        self.ledger = live.table("silver_ledger")
        self.drift = live.table("category_drift")
        self.labels = MergedTable(mart.spark, f"{live.path}/labels", "start_month")
        self.activity = MergedTable(mart.spark, f"{live.path}/activity", "start_month")
        self.predictions = MergedTable(mart.spark, f"{live.path}/predictions")
        self.confusion = MergedTable(mart.spark, f"{live.path}/confusion_metrics")
