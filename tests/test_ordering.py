import numpy as np
import pytest

from riskmill.operators import ordering
from riskmill.operators.ordering import (
    approximate_quantiles,
    exact_quantiles,
    approximate_quantiles_by_group,
    add_running_totals,
)
from tests.support import assert_same_rows, create_df

RNG = np.random.default_rng(3)
DISTRIBUTIONS = {
    "spread": RNG.normal(size=400) * 10.0 ** RNG.integers(-300, 300, 400),
    "tied": RNG.choice([-1.0, -0.0, 0.0, 0.0, 0.0, 2.0], 400),
    "within_one_band": 1e9 + RNG.random(400),
    "neighbouring_doubles": 1 + RNG.integers(0, 50, 400) * np.finfo(float).eps,
    "constant": np.full(400, 0.1),
}
DISTRIBUTIONS_SCHEMA = ", ".join(f"{name} double" for name in DISTRIBUTIONS)


@pytest.mark.parametrize("parts", [2, 10])
def test_exact_quantiles_match_full_sort(spark, parts):
    invalid_rows = [(None,) * len(DISTRIBUTIONS), (float("nan"),) * len(DISTRIBUTIONS)]
    df = create_df(
        spark, [*zip(*DISTRIBUTIONS.values()), *invalid_rows], DISTRIBUTIONS_SCHEMA
    )
    quantiles = exact_quantiles(df, list(DISTRIBUTIONS), parts).collect()
    assert len(quantiles) == len(DISTRIBUTIONS) * (parts - 1)
    for row in quantiles:
        sorted_values, (index, remainder) = np.sort(
            DISTRIBUTIONS[row.variable]
        ), divmod(399 * row.cut_no, parts)
        assert (row.lower, row.upper, row.value_count) == (
            sorted_values[index],
            sorted_values[index + (remainder > 0)],
            400,
        )
        assert row.quantile == pytest.approx(
            np.quantile(sorted_values, row.cut_no / parts), rel=1e-12, abs=0
        )


def test_exact_quantiles_treat_weights_as_frequencies(spark):
    df = create_df(
        spark,
        [(5, 3, None), (1, 1, None), (9, 7, None), (None, 4, None)],
        "x int, n int, unfilled float",
    )
    quantiles = (
        exact_quantiles(df, ["x", "unfilled"], 10, weight="n")
        .orderBy("cut_no")
        .collect()
    )
    assert [row.quantile for row in quantiles] == [5, 5, 5, 9, 9, 9, 9, 9, 9]


def test_infinite_values_sort_last_and_first(spark):
    df = create_df(spark, [(float("inf"),), (3.0,), (float("-inf"),)], "x double")
    assert exact_quantiles(df, ["x"], 2).first().quantile == 3


def test_approximate_quantiles_are_observed_values_within_rank_error(spark):
    df = create_df(
        spark, zip(*DISTRIBUTIONS.values()), DISTRIBUTIONS_SCHEMA
    ).repartition(5)
    for row in approximate_quantiles(
        df, list(DISTRIBUTIONS), 10, rank_error=0.01
    ).collect():
        observed = DISTRIBUTIONS[row.variable]
        assert row.quantile in observed
        assert (
            np.mean(observed < row.quantile) - 0.011
            <= row.cut_no / 10
            <= np.mean(observed <= row.quantile) + 0.011
        )


def test_quantiles_of_large_groups_are_within_rank_error(spark):
    df = spark.range(600_000, numPartitions=9).selectExpr(
        "id % 3 as g", "id / 600000 as x", "int(null) as unfilled"
    )
    quantiles = approximate_quantiles_by_group(
        df, ["x", "unfilled"], 10, ["g"]
    ).collect()
    assert len(quantiles) == 27 and all(
        abs(row.quantile - row.cut_no / 10) < 0.005 for row in quantiles
    )


@pytest.mark.parametrize("number_type", ["double", "float"])
def test_running_totals_match_cumulative_sum(spark, number_type):
    samples = np.concatenate(
        [
            RNG.normal(size=150),
            DISTRIBUTIONS["neighbouring_doubles"],
            7 + RNG.random(90) / 1e4,
            [0.0],
        ]
    )
    sorted_values = np.unique(
        samples.astype(np.float32 if number_type == "float" else float)
    ).tolist()
    rows, expected = [], []
    for group in ("a", None):
        amounts = RNG.integers(0, 9, len(sorted_values)).tolist()
        rows += [(group, x, n) for x, n in zip(sorted_values, amounts)]
        expected += [
            (group, x, sum(amounts[:i]), sum(amounts))
            for i, x in enumerate(sorted_values)
        ]
    totals_df = add_running_totals(
        create_df(spark, rows, f"g string, x {number_type}, n bigint"),
        ["g"],
        "x",
        ["n"],
    )
    assert {
        (row.g, row.x, row.n_below, row.n_total) for row in totals_df.collect()
    } == set(expected)
    assert_same_rows(
        totals_df.groupBy("g").count(),
        [("a", len(sorted_values)), (None, len(sorted_values))],
    )


def test_only_dense_ranges_of_doubles_use_fine_grained_buckets(spark, monkeypatch):
    counts_by_level = []
    original_banded_totals = ordering._banded_totals

    def banded_totals_spy(counts_df, *args):
        counts_by_level.append(dict(counts_df.groupBy("g").count().collect()))
        return original_banded_totals(counts_df, *args)

    monkeypatch.setattr(ordering, "_banded_totals", banded_totals_spy)
    monkeypatch.setattr(ordering, "MAX_WIDE_BAND_VALUES", 500, raising=False)
    sparse = np.concatenate(
        [np.linspace(-2, -1, 1_000), [0.0], np.linspace(1, 2, 1_000)]
    )
    dense = 1.5 + np.arange(600) / 1e6
    groups = {
        "spread": sparse.tolist(),
        None: np.unique(np.concatenate([sparse, dense, -dense])).tolist(),
    }
    df = create_df(
        spark,
        [(group, x, 1) for group in groups for x in groups[group]],
        "g string, x double, n bigint",
    )
    expected = [
        (group, x, 1, i, len(values))
        for group, values in groups.items()
        for i, x in enumerate(values)
    ]
    assert_same_rows(add_running_totals(df, ["g"], "x", ["n"]), expected)
    assert (
        counts_by_level[1]["spread"] < 40 and 1_200 < counts_by_level[1][None] < 1_500
    )
