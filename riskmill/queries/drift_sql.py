"""DuckDB SQL equivalents of the ``drift`` queries. The metric helpers take long-format ``variable, period, x`` rows."""

from riskmill.queries.data_sql import (
    FINANCIALS,
    MEASURES,
    SAVED_BASELINES,
    parse_date,
    render_each,
    known,
    trunc_month,
)
from riskmill.queries.drift import CATEGORICAL, FIGURES
from riskmill.queries.features_sql import (
    ACTIVE_FEATURE_STORE,
    GOLD_FEATURE_STORE,
    NUMERIC_FEATURES,
    with_click_columns,
)
from riskmill.queries.splits_sql import LAGGED_TRAINING_SET
from riskmill.settings import DEFAULTS

BASELINE = "DATE '2024-01-01'"
_PSI_TERM = "(a - e) * ln((a + 0.000001) / (e + 0.000001))"


def decile_edges(expr: str) -> str:
    """Return a SQL aggregate that lists the percentiles from 0 to 100 in steps of 10."""
    return f"quantile_cont({expr}, [{render_each('0.@', range(10))}, 1.0])"


def bin_index(expr: str) -> str:
    """Return SQL counting the ``edges`` below a value beyond rounding error, clamped to 1-10. Null maps to bin 10."""
    edges_below_count = (
        f"len([edge FOR edge IN edges IF {expr}::DOUBLE - edge > 1e-10])"
    )
    return f"if({expr} IS NULL, 10, least(greatest({edges_below_count}, 1), 10))::INT"


def drift_severity(metric: str) -> str:
    """Return SQL that classifies a drift metric by severity."""
    return f"CASE WHEN {metric} < 0.10 THEN 'Stable' WHEN {metric} < 0.25 THEN 'Moderate' ELSE 'Significant' END"


def _unpivot_sql(source_sql: str, period_expr: str, columns, value_fn=known) -> str:
    return f"""
    SELECT unnest({list(columns)}) AS variable, {period_expr} AS period, unnest([{", ".join(map(value_fn, columns))}]) AS x
    FROM ({source_sql}) WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL
    """


def _numeric_psi_sql(values_sql: str, baseline_period: str) -> str:
    return f"""
    WITH observed AS ({values_sql}),
    fitted AS (SELECT variable, {decile_edges("x")} AS edges FROM observed WHERE period = {baseline_period} GROUP BY 1),
    binned AS (SELECT *, {bin_index("x")} AS bin FROM observed LEFT JOIN fitted USING (variable)),
    shares AS (
        SELECT variable, period, edges, count(*) AS row_count, unnest(range(1, 11)) AS bin_no,
            unnest([{render_each("avg((bin = @)::INT)", range(1, 11))}]) AS a
        FROM binned GROUP BY variable, period, edges)
    SELECT variable, period, row_count, sum({_PSI_TERM}) FILTER (edges IS NOT NULL) AS psi
    FROM shares LEFT JOIN (SELECT variable, bin_no, a AS e FROM shares WHERE period = {baseline_period})
        USING (variable, bin_no)
    GROUP BY ALL
    """


def _mean_shift_sql(values_sql: str, baseline_period: str) -> str:
    return f"""
    WITH moments AS (SELECT variable, period, avg(x) AS mean, stddev_pop(x) AS sd FROM ({values_sql}) GROUP BY ALL)
    SELECT c.variable, c.period, b.mean AS baseline_mean, b.sd AS baseline_sd, c.mean AS current_mean,
        abs(c.mean - b.mean) / (b.sd + 0.000001) AS csi
    FROM moments c LEFT JOIN (FROM moments WHERE period = {baseline_period}) b USING (variable)
    """


def _category_shares_sql(values_sql: str, baseline_period: str) -> str:
    return f"""
    WITH observed AS ({values_sql}),
    counts AS (SELECT variable, period, x AS category, count(*) AS n FROM observed WHERE x IS NOT NULL GROUP BY ALL),
    expected AS (
        FROM (SELECT DISTINCT variable, period FROM observed)
        JOIN (SELECT variable, category, n FROM counts WHERE period = {baseline_period}) USING (variable))
    SELECT variable, period, category, coalesce(b.n, 0) AS baseline_count, coalesce(c.n, 0) AS current_count,
        coalesce(b.n / sum(b.n) OVER side, 0) AS baseline_share, coalesce(c.n / sum(c.n) OVER side, 0) AS current_share
    FROM counts c FULL JOIN expected b USING (variable, period, category) WINDOW side AS (PARTITION BY variable, period)
    """


def _categorical_psi_sql(values_sql: str, baseline_period: str) -> str:
    return f"""
    SELECT variable, period, sum(current_count)::BIGINT AS value_count,
        sum((current_share - baseline_share) * ln(
            if(current_count = 0, 0.000001, current_share) / if(baseline_count = 0, 0.000001, baseline_share))) AS psi
    FROM ({_category_shares_sql(values_sql, baseline_period)}) GROUP BY ALL
    """


CLICK_VALUES = _unpivot_sql(
    "FROM feature_clickstream", trunc_month("snapshot_date"), MEASURES
)
_CATEGORIES = _unpivot_sql(FINANCIALS, "snapshot_date", CATEGORICAL, str)

PSI_NUMERIC = f"SELECT * RENAME (period AS snapshot_month) FROM ({_numeric_psi_sql(CLICK_VALUES, BASELINE)})"

CSI_MEAN_SHIFT = f"""
SELECT * RENAME (period AS snapshot_month), {drift_severity("csi")} AS csi_category
FROM ({_mean_shift_sql(CLICK_VALUES, BASELINE)})
"""

CATEGORY_SHARES = f"SELECT * RENAME (period AS snapshot_date) FROM ({_category_shares_sql(_CATEGORIES, BASELINE)})"

PSI_CATEGORICAL = f"""
SELECT * RENAME (period AS snapshot_date) FROM ({_categorical_psi_sql(_CATEGORIES, BASELINE)}) WHERE value_count > 0
"""

SCORE_PSI = f"""
SELECT period AS snapshot_date, row_count, psi, {drift_severity("psi")} AS psi_category
FROM ({_numeric_psi_sql(_unpivot_sql("FROM model_predictions", "snapshot_date", ["prediction_score"]), BASELINE)})
"""

CSI_SCORE_BANDS = f"""
WITH pairs AS (
    SELECT *, {known("prediction_score")} AS score
    FROM model_predictions JOIN features_financials USING (customer_id, snapshot_date)),
binned AS (
    SELECT snapshot_date, {bin_index("score")} AS bin, unnest({list(FIGURES)}) AS variable,
        unnest([{", ".join(map(known, FIGURES))}]) AS x
    FROM (SELECT *, (SELECT {decile_edges("b.score")} FROM pairs b WHERE b.snapshot_date = {BASELINE}) AS edges FROM pairs)
    WHERE edges IS NOT NULL),
profiles AS (
    SELECT variable, snapshot_date, bin,
        avg(x) / nullif(sum(avg(x)) OVER (PARTITION BY variable, snapshot_date), 0) AS a
    FROM binned GROUP BY variable, snapshot_date, bin),
terms AS (
    SELECT *, CASE WHEN (a + 0.000001) / nullif(e + 0.000001, 0) > 0 THEN {_PSI_TERM} END AS term
    FROM profiles LEFT JOIN (SELECT variable, bin, a AS e FROM profiles WHERE snapshot_date = {BASELINE})
        USING (variable, bin))
SELECT variable, snapshot_date, count(term)::INT AS bin_count, coalesce(sum(term), 0) AS csi FROM terms GROUP BY ALL
"""

DENSITY_COMPARE = f"""
WITH observed AS (SELECT variable, period, x AS v FROM ({_unpivot_sql(FINANCIALS, "snapshot_date", FIGURES)})
                  WHERE x IS NOT NULL),
points AS (
    SELECT *, coalesce(low - 3 * h + point_no * (high - low + 6 * h) / 199, low) AS x
    FROM (SELECT variable, period, min(v) AS low, max(v) AS high,
              if(min(v) < max(v), stddev_samp(v) * pow(count(*), -0.2), NULL) AS h,
              unnest(range(if(min(v) < max(v), 200, 1)))::INT AS point_no
          FROM observed GROUP BY variable, period))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM (
    SELECT variable, period AS snapshot_date, point_no, period = {BASELINE} AS is_baseline, x,
        avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM points JOIN observed USING (variable, period) GROUP BY ALL)
"""

_LIVE_BASELINE = "(FROM live_baseline)"
_MONITORED_NUMBERS = _unpivot_sql(
    "FROM store", "snapshot_date", DEFAULTS.monitoring.numeric
)
_MONITORED_CATEGORIES = _unpivot_sql(
    "FROM store", "snapshot_date", DEFAULTS.monitoring.categorical, str
)

_STABILITY_QUERY_BODY = f"""
live_baseline AS MATERIALIZED (
    SELECT {parse_date("replace(try(card_json ->> '$.training_window[1]'), '_', '-')")} FROM model_cards
    WHERE folder = 'deployed_model'),
indices AS (
    SELECT variable, period, 'numeric' AS variable_type, psi, csi
    FROM ({_numeric_psi_sql(_MONITORED_NUMBERS, _LIVE_BASELINE)})
    JOIN ({_mean_shift_sql(_MONITORED_NUMBERS, _LIVE_BASELINE)}) USING (variable, period)
    UNION ALL
    SELECT variable, period, 'categorical', coalesce(psi, 0), coalesce(abs(psi), 0)
    FROM (SELECT DISTINCT variable, period FROM ({_MONITORED_CATEGORIES}))
    LEFT JOIN ({_categorical_psi_sql(_MONITORED_CATEGORIES, _LIVE_BASELINE)}) USING (variable, period))
SELECT variable, period AS curr_snapshot, variable_type, {_LIVE_BASELINE} AS ref_snapshot, psi, csi,
    {drift_severity("psi")} AS psi_category, {drift_severity("csi")} AS csi_category
FROM indices WHERE period >= DATE '2024-06-01' AND {_LIVE_BASELINE} IN (SELECT snapshot_date FROM store)
"""

STABILITY_REPORT = f"WITH store AS MATERIALIZED ({with_click_columns(GOLD_FEATURE_STORE)}), {_STABILITY_QUERY_BODY}"

ACTIVE_BOOK_STABILITY = f"""
WITH store AS MATERIALIZED ({with_click_columns(ACTIVE_FEATURE_STORE)}), {_STABILITY_QUERY_BODY}
"""

_TRAIN_ROWS = f"{with_click_columns(LAGGED_TRAINING_SET)} WHERE split = 'train'"

FEATURE_INFORMATION_VALUE = f"""
WITH observed AS MATERIALIZED ({_unpivot_sql(_TRAIN_ROWS, "label", NUMERIC_FEATURES)}),
fitted AS (SELECT variable, ({decile_edges("x")})[2:10] AS edges, count(DISTINCT x) AS kinds FROM observed GROUP BY 1),
bins AS (
    SELECT variable, sum(period) AS bad, sum(1 - period) AS good FROM observed JOIN fitted USING (variable)
    GROUP BY variable, x IS NULL, len([edge FOR edge IN edges IF x - edge > 1e-10]),
        if(kinds <= 10 OR len([edge FOR edge IN edges IF abs(x - edge) <= 1e-10]) > 1, x, NULL))
SELECT variable AS feature, sum({_PSI_TERM}) AS information_value
FROM (SELECT variable, bad / nullif(sum(bad) OVER whole, 0) AS a, good / nullif(sum(good) OVER whole, 0) AS e
      FROM bins WINDOW whole AS (PARTITION BY variable))
GROUP BY variable
"""

_SCORED_MONTHS = f"FROM ({with_click_columns(GOLD_FEATURE_STORE)}) WHERE snapshot_date >= DATE '2024-06-01'"

CARD_BASELINE_DRIFT = f"""
WITH cuts AS (
    SELECT folder, feature AS variable, unnest(range(1, 11)) AS k, unnest(list_sort(deciles::FLOAT[])) AS edge
    FROM ({SAVED_BASELINES})),
reached AS (
    SELECT folder, variable, period, k, count(x) AS value_count,
        least(greatest(k / 10, avg((x::FLOAT < edge)::INT)), avg((x::FLOAT <= edge)::INT)) AS c
    FROM cuts JOIN ({_unpivot_sql(_SCORED_MONTHS, "snapshot_date", NUMERIC_FEATURES)}) USING (variable)
    GROUP BY folder, variable, period, k),
summed AS (
    SELECT folder, variable, period, value_count, sum({_PSI_TERM}) FILTER (value_count > 0) AS total
    FROM (SELECT *, c - lag(c, 1, 0) OVER (PARTITION BY folder, variable, period ORDER BY k) AS a, 0.1::DOUBLE AS e
          FROM reached)
    GROUP BY ALL)
SELECT folder, variable AS feature, period AS snapshot_date, value_count, if(total < 1e-12, 0, total) AS psi,
    {drift_severity("psi")} AS psi_category
FROM summed
"""
