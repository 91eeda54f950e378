import numpy as np
import pytest

from riskmill.operators import drift
from riskmill.operators.density import compute_density_curves
from riskmill.settings import DriftLimits
from tests.support import day, create_df, values

BASELINE, CURRENT = day("2024-01"), day("2024-02")


def create_two_period_df(spark, baseline, current, data_type="double"):
    return create_df(
        spark,
        [(BASELINE, x) for x in baseline] + [(CURRENT, x) for x in current],
        f"p date, x {data_type}",
    )


@pytest.mark.parametrize(
    "current, psi",
    [
        (range(1, 11), 0),
        ([99] * 10, 12.433960),
        ([1, 2, 3, 4, 5, *[None] * 4, float("nan")], 5.248946),
    ],
)
def test_numeric_psi(spark, current, psi):
    psi_df = drift.numeric_psi(
        create_two_period_df(spark, range(1, 11), current), ["x"], "p", BASELINE
    )
    assert values(psi_df.orderBy("p"), "psi") == pytest.approx([0, psi], abs=1e-6)


def test_value_on_interpolated_edge_falls_in_lower_bin(spark):
    for low in (-7, 1, 100):
        edges = drift.fit_bin_edges(
            create_df(spark, [(low / 3,), ((low + 10) / 3,)], "x double"), ["x"]
        )["x"]
        edge_values_df = create_df(
            spark, [((low + step) / 3,) for step in range(1, 10)], "x double"
        )
        assert values(
            edge_values_df.select(drift.bin_number("x", edges).alias("bin")), "bin"
        ) == list(range(1, 10))


@pytest.mark.parametrize(
    "baseline, current, psi",
    [("aabb", [*"aaab", None], 0.274653), ("ab", "ac", 13.122363)],
)
def test_categorical_psi(spark, baseline, current, psi):
    drift_df = drift.category_drift(
        create_two_period_df(spark, baseline, current, "string"), ["x"], "p", BASELINE
    )
    assert values(
        drift.categorical_psi(drift_df, "p").orderBy("p"), "psi"
    ) == pytest.approx([0, psi], abs=1e-6)


def test_mean_shift(spark):
    shifts_df = drift.mean_shift(
        create_two_period_df(spark, [1, 3, None], [2, 4]), ["x"], "p", BASELINE
    )
    assert values(shifts_df.orderBy("p"), "csi") == pytest.approx(
        [0, 0.999999], abs=1e-9
    )


def test_classify_severity(spark):
    psi_df = create_df(
        spark, [(0.0999,), (0.10,), (0.25,), (None,), (float("nan"),)], "psi double"
    )
    severity_df = psi_df.select(
        drift.classify_severity("psi", DriftLimits()).alias("grade")
    )
    assert values(severity_df, "grade") == [
        "Stable",
        "Moderate",
        "Significant",
        "Significant",
        "Significant",
    ]


def test_density_matches_reference_kde_including_tails(spark):
    observed = np.append(np.random.default_rng(2).lognormal(size=2000), 400.0)
    curves = compute_density_curves(
        create_two_period_df(spark, observed.tolist(), [7, 7, None]), ["x"], "p"
    ).collect()
    assert [
        (row.point_no, row.x, row.density) for row in curves if row.p == CURRENT
    ] == [(0, 7, None)]
    points = sorted((row.x, row.density) for row in curves if row.p == BASELINE)
    bandwidth = observed.std(ddof=1) * len(observed) ** -0.2
    grid = np.linspace(
        observed.min() - 3 * bandwidth, observed.max() + 3 * bandwidth, 200
    )
    expected = np.exp(-(((grid[:, None] - observed) / bandwidth) ** 2) / 2).mean(1) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        points,
        np.column_stack([grid, np.where(expected < 1e-12, 0, expected)]),
        rtol=1e-10,
    )
