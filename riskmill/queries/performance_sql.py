"""DuckDB SQL equivalents of the queries in ``performance``."""

from riskmill.queries.data_sql import FINANCIALS, LOAN_OUTCOMES, known, add_months
from riskmill.queries.drift_sql import BASELINE, bin_index, decile_edges

PREDICTION_OUTCOMES = f"""
SELECT p.customer_id, p.snapshot_date, p.prediction_score, p.model_version,
    {add_months("p.snapshot_date", 4)} AS label_snapshot, o.label
FROM model_predictions p JOIN ({LOAN_OUTCOMES}) o
    ON o.customer_id = p.customer_id AND o.loan_start_date = p.snapshot_date
WHERE NOT isnan(p.prediction_score)
"""


def ranking_metrics_sql(outcomes_sql: str, group_by: str) -> str:
    """Return SQL for AUC and Gini from the positives' mid-rank sum, and KS from the two classes' empirical CDFs."""
    return f"""
    SELECT {group_by}, count(*) AS row_count, sum(label)::BIGINT AS positive_count,
        (sum(label * mid_rank) - max(p * (p + 1) / 2)) / nullif(max(p * n), 0) AS auc, 2 * auc - 1 AS gini,
        max(abs(p_at_most * n - n_at_most * p)) / nullif(max(p * n), 0) AS ks
    FROM (
        SELECT *, (rank() OVER up_to + count(*) OVER up_to) / 2 AS mid_rank,
            sum(label) OVER up_to AS p_at_most, sum(1 - label) OVER up_to AS n_at_most,
            sum(label) OVER whole AS p, sum(1 - label) OVER whole AS n
        FROM ({outcomes_sql}) WINDOW whole AS (PARTITION BY {group_by}), up_to AS (PARTITION BY {group_by} ORDER BY prediction_score))
    GROUP BY {group_by}
    """


def _confusion_metrics_sql(outcomes_sql: str, group_by: str) -> str:
    return f"""
    SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, if(tp = 0, 0, tp / (tp + fp)) AS "precision",
        if(tp = 0, 0, tp / (tp + fn)) AS recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM (
        SELECT {group_by}, count(*) FILTER (flagged AND label = 1) AS tp, count(*) FILTER (flagged AND label = 0) AS fp,
            count(*) FILTER (NOT flagged AND label = 1) AS fn, count(*) FILTER (NOT flagged AND label = 0) AS tn
        FROM (SELECT *, prediction_score > cutoff::FLOAT AS flagged FROM ({outcomes_sql})) GROUP BY {group_by})
    """


def with_breach_flags(metrics_sql: str, period_col: str) -> str:
    """Return SQL that appends the four breach flags to a metrics query with one row per period."""
    return f"""
    SELECT *, auc_breached OR gini_breached
        OR (ks_breached AND lag(ks_breached, 1, false) OVER (ORDER BY {period_col})) AS breach_flag
    FROM (SELECT *, coalesce(auc < 0.70, false) AS auc_breached, coalesce(gini < 0.50, false) AS gini_breached,
              coalesce(ks < 0.40, false) AS ks_breached
          FROM ({metrics_sql}))
    """


RANKING_METRICS = ranking_metrics_sql(PREDICTION_OUTCOMES, "snapshot_date")

THRESHOLD_METRICS = _confusion_metrics_sql(
    f"SELECT *, 0.5 AS cutoff FROM ({PREDICTION_OUTCOMES})", "snapshot_date"
)

_OUTCOMES_BY_CUTOFF = (
    f"SELECT *, unnest(range(1, 20)) / 20 AS cutoff FROM ({PREDICTION_OUTCOMES})"
)

CUTOFF_TRADEOFFS = f"""
SELECT *, (fn + tn) / (tp + fp + fn + tn) AS pass_rate, fn / nullif(fn + tn, 0) AS passed_default_rate
FROM ({_confusion_metrics_sql(_OUTCOMES_BY_CUTOFF, "model_version, cutoff")})
"""

BREACH_FLAGS = with_breach_flags(
    f"""
    SELECT snapshot_date, auc, gini, ks
    FROM (SELECT DISTINCT snapshot_date FROM model_predictions) LEFT JOIN ({RANKING_METRICS}) USING (snapshot_date)
    """,
    "snapshot_date",
)

MODEL_LIFETIME_METRICS = f"""
FROM (SELECT model_version, min(snapshot_date) AS first_month, max(snapshot_date) AS last_month
      FROM ({PREDICTION_OUTCOMES}) GROUP BY 1)
JOIN ({ranking_metrics_sql(PREDICTION_OUTCOMES, "model_version")}) USING (model_version)
"""

SEGMENT_PERFORMANCE = ranking_metrics_sql(
    f"""
    SELECT *, (SELECT coalesce(min(credit_mix), 'Unknown') FROM ({FINANCIALS}) f
               WHERE f.customer_id = o.customer_id AND f.snapshot_date = o.snapshot_date) AS segment
    FROM ({PREDICTION_OUTCOMES}) o
    """,
    "model_version, segment",
)

SCORE_BAND_OUTCOMES = f"""
SELECT snapshot_date, {bin_index("prediction_score")} AS bin, count(*) AS row_count, sum(label)::BIGINT AS positive_count,
    avg(label) AS default_rate, avg(prediction_score) AS mean_score
FROM (
    SELECT *, (SELECT {decile_edges(known("b.prediction_score"))} FROM model_predictions b
               WHERE b.snapshot_date = {BASELINE}) AS edges
    FROM ({PREDICTION_OUTCOMES}))
WHERE edges IS NOT NULL GROUP BY 1, 2
"""

AUC_CONFIDENCE = f"""
WITH shares AS (
    SELECT snapshot_date, label,
        if(label = 1,
           (sum(1 - label) OVER up_to - sum(1 - label) OVER tied / 2) / nullif(sum(1 - label) OVER whole, 0),
           (sum(label) OVER up_to - sum(label) OVER tied / 2) / nullif(sum(label) OVER whole, 0)) AS beaten
    FROM ({PREDICTION_OUTCOMES})
    WINDOW whole AS (PARTITION BY snapshot_date), tied AS (PARTITION BY snapshot_date, prediction_score),
        up_to AS (PARTITION BY snapshot_date ORDER BY prediction_score))
SELECT * EXCLUDE (reach), if(auc - reach < 0, 0, auc - reach) AS auc_low,
    if(auc + reach > 1, 1, auc + reach) AS auc_high, auc_high < 0.70 AS clearly_breached
FROM (
    SELECT snapshot_date, count(*) AS row_count, sum(label)::BIGINT AS positive_count,
        avg(beaten) FILTER (label = 1) AS auc,
        sqrt(var_samp(beaten) FILTER (label = 1) / sum(label) + var_samp(beaten) FILTER (label = 0) / sum(1 - label))
            AS standard_error,
        1.959963984540054 * standard_error AS reach
    FROM shares GROUP BY 1)
"""

SCORE_CALIBRATION = f"""
SELECT snapshot_date, count(*) AS row_count, avg(p) AS mean_score, avg(label) AS default_rate,
    avg((label - p) ** 2) AS brier, avg(-ln(greatest(if(label = 1, p, 1 - p), 1e-15))) AS log_loss,
    sum(label - p) / nullif(sqrt(sum(p * (1 - p))), 0) AS excess_z
FROM (SELECT *, prediction_score::DOUBLE AS p FROM ({PREDICTION_OUTCOMES})) GROUP BY 1
"""
