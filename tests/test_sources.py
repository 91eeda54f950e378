import csv
import io
import logging
import random
from pathlib import Path

import pytest

from riskmill.feeds import LEDGER
from riskmill.plans.gold import build_label_store
from riskmill.queries.loading import financials_csv_parse
from riskmill.sources.tables import Table
from tests.support import assert_same_rows, clean_feed, day, create_df, values

MAY, JUNE = day("2024-05"), day("2024-06")
SCHEMA = "snapshot_date date, n int"


def get_parquet_mtimes(directory: Path) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    table.replace_all(create_df(spark, [(MAY, 1), (JUNE, 2), (None, 3)], SCHEMA))
    may_mtimes = get_parquet_mtimes(tmp_path / "t" / f"snapshot_date={MAY}")
    for _ in range(2):
        table.replace_partitions(create_df(spark, [(JUNE, 4), (JUNE, 4)], SCHEMA))
    table.replace_partitions(create_df(spark, [], SCHEMA))
    assert_same_rows(table.read(), [(MAY, 1), (JUNE, 4), (JUNE, 4), (None, 3)])
    assert (
        may_mtimes
        and get_parquet_mtimes(tmp_path / "t" / f"snapshot_date={MAY}") == may_mtimes
    )


def test_full_overwrite_with_empty_df_drops_partitions_and_preserves_schema(
    spark, tmp_path
):
    table = Table(spark, tmp_path / "t")
    table.replace_all(create_df(spark, [(MAY, 1)], SCHEMA))
    table.replace_all(create_df(spark, [], SCHEMA))
    assert table.read().dtypes == [("snapshot_date", "date"), ("n", "int")]
    assert table.read().isEmpty() and not table.has_partitions()


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, tmp_path):
    table = Table(spark, tmp_path / "t")
    table.replace_partitions(create_df(spark, [(MAY, 1)], SCHEMA))
    table.replace_partitions(
        create_df(spark, [(JUNE, "x")], "snapshot_date date, note string")
    )
    assert_same_rows(table.read(), [(MAY, 1, None), (JUNE, None, "x")])
    table.replace_partitions(
        create_df(spark, [(JUNE, "y")], "snapshot_date date, NOTE string")
    )
    assert_same_rows(table.read(), [(MAY, 1, None), (JUNE, None, "y")])
    with pytest.raises(TypeError, match="n:int"):
        table.replace_partitions(
            create_df(spark, [(JUNE, "1")], "snapshot_date date, n string")
        )


def test_rebuilding_gold_partition_from_empty_input_removes_stale_rows(spark, tmp_path):
    label_store = Table(spark, tmp_path / "labels")
    loan = {"customer_id": "A", "loan_start_date": day("2024-01"), "installment_num": 4}
    build_label_store(
        clean_feed(spark, LEDGER, [loan | {"snapshot_date": m} for m in (MAY, JUNE)]),
        label_store,
        [MAY, JUNE],
    )
    build_label_store(clean_feed(spark, LEDGER, []), label_store, [JUNE])
    assert values(label_store.read(), "snapshot_date") == [MAY]


def test_rejected_branch_files_are_logged(spark, awkward_dir, caplog):
    parsed_df = financials_csv_parse(spark, awkward_dir)
    assert "Rejecting file 2 " in caplog.text
    first_line_df = parsed_df.filter("line_no = 1").select(
        "customer_id", "type_of_loan", "monthly_inhand_salary", "credit_mix"
    )
    assert first_line_df.collect() == [("A", 'Auto Loan, and "Big" Loan', 150.0, None)]


def generate_random_rows(alphabet: str, num_rows: int = 3000) -> list[list[str]]:
    """Generate synthetic rows of three short strings from ``alphabet`` to exercise CSV parsing edge cases."""
    rng = random.Random(4)
    return [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(num_rows)
    ]


def to_csv(rows: list[list[str]]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue()
