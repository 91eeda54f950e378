import random

import pytest
from pyspark.sql import functions as F

from riskmill.llm import findings
from riskmill.llm.findings import join_findings, split_by_bloom_filter
from riskmill.llm.frames import document_key
from riskmill.llm.jaccard_join import drop_near_duplicates
from riskmill.llm.line_dedup import dedup_lines
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    uses_python_udf,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df

JOIN_STRATEGY_OVERRIDES = {
    "broadcast": {},
    "sieved": {"BROADCAST_BYTES": 0},
    "crowded sieve": {"BROADCAST_BYTES": 0, "MAX_BLOCKS": 1},
    "shuffled": {"BROADCAST_BYTES": 0, "MAX_BLOCKS": 0},
}


@pytest.mark.parametrize("route", JOIN_STRATEGY_OVERRIDES)
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_all_join_strategies_match_plain_join(spark, monkeypatch, route, how):
    for setting, value in JOIN_STRATEGY_OVERRIDES[route].items():
        monkeypatch.setattr(findings, setting, value)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(str, range(400))]),
        (None, "no id"),
        (3, "one"),
        (3, "another"),
    ]
    finding_rows = {row for row in rows[:-1] if not (row[0] or 0) % 3}
    docs = add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    join_key = document_key("doc_id", "text")
    joined_df, finding_col = join_findings(
        docs,
        join_key,
        create_df(spark, finding_rows, DOCUMENTS_SCHEMA).select(join_key.alias("doc")),
        96,
        how,
    )

    expected = [
        row
        for row in rows
        if how == "left" or (row in finding_rows) != (how == "left_anti")
    ]
    assert joined_df.columns == docs.columns + [finding_col] * (
        how in ("inner", "left")
    )
    if finding_col in joined_df.columns:
        flagged_df = joined_df.select("doc_id", "text", F.col(finding_col).isNotNull())
        assert_same_rows(flagged_df, [(*row, row in finding_rows) for row in expected])
    else:
        assert_same_rows(joined_df.select("doc_id", "text"), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    findings_df = spark.range(4_000).toDF("doc")
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(104_000),
        F.col("id"),
        findings_df,
        4_000 // findings.USUAL_KEYS_PER_BLOCK,
    )
    assert candidates_df.filter("id < 4000").count() == 4_000
    assert (
        104_000 - unmatched_df.count() == candidates_df.count() < 4_500
        and not uses_python_udf(candidates_df)
    )


def test_deduplicates_when_findings_exceed_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(findings, "BROADCAST_BYTES", 0)
    first, second = (
        prose(random.Random(seed), 200).replace("\n", " ") for seed in (1, 2)
    )
    docs = documents(
        spark, [first, second, f"{first} more", f"own line\n{second}", None]
    )
    assert [row.text for row in collect_sorted_by_id(dedup_lines(docs))] == [
        first,
        second,
        "",
        "own line",
        None,
    ]
    assert [row.doc_id for row in collect_sorted_by_id(drop_near_duplicates(docs))] == [
        0,
        1,
        4,
    ]
