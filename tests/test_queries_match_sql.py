"""Tests that queries match their reference SQL, where it exists, on sample, edge-case, incomplete and empty tables."""

import importlib

import pytest

from riskmill.queries.catalog import QUERIES
from riskmill.runtime import map_concurrently
from tests.support import assert_matches_sql, physical_plan


def iter_queries_with_sql():
    for name, query in QUERIES.items():
        if query.__module__ != "riskmill.queries.training":
            sql_module = importlib.import_module(f"{query.__module__}_sql")
            if hasattr(sql_module, name.upper()):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize("query, sql", list(iter_queries_with_sql()))
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, patchy_dir, empty_dir, query, sql
):
    def run_and_validate(data_dir: str):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        return result_df

    for result_df in map_concurrently(
        spark, run_and_validate, [sample_dir, awkward_dir, patchy_dir, empty_dir]
    ):
        plan = physical_plan(result_df)
        assert not [
            node
            for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
            if node in plan
        ]
