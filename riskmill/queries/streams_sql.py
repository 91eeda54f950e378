"""DuckDB SQL equivalents of the final tables produced by ``streams``."""

from riskmill.queries.data_sql import (
    IN_CLICK_WINDOW,
    IS_OVERDUE,
    LOANS,
    MEASURES,
    render_each,
)
from riskmill.queries.drift_sql import PSI_CATEGORICAL, drift_severity
from riskmill.queries.loading_sql import SILVER_LEDGER
from riskmill.queries.performance_sql import THRESHOLD_METRICS
from riskmill.queries.scoring_sql import SCORE_NEW_LOANS

STREAM_SILVER_LEDGER = SILVER_LEDGER

STREAM_LABEL_UPSERT = f"""
SELECT customer_id, loan_start_date, max({IS_OVERDUE})::INT AS default_flag,
    min(snapshot_date) FILTER ({IS_OVERDUE}) AS first_overdue_date, max(snapshot_date) AS last_snapshot_date
FROM (FROM lms_loan_daily UNION ALL BY NAME FROM lms_loan_late)
WHERE customer_id IS NOT NULL AND loan_start_date > DATE '2023-03-01'
GROUP BY ALL
"""

STREAM_CLICK_FEATURES = f"""
SELECT l.customer_id, l.loan_start_date, count(*) AS click_rows,
    {render_each("coalesce(avg(@), 0) AS avg_@_l3m", MEASURES)}, {render_each("coalesce(sum(@), 0)::DOUBLE AS sum_@_l3m", MEASURES)}
FROM ({LOANS}) l JOIN feature_clickstream c ON {IN_CLICK_WINDOW}
GROUP BY 1, 2
"""

STREAM_LOAN_SCORING = f"SELECT * EXCLUDE (snapshot_date) FROM ({SCORE_NEW_LOANS})"

STREAM_CONFUSION_COUNTS = THRESHOLD_METRICS

STREAM_CATEGORY_DRIFT = (
    f"SELECT *, {drift_severity('psi')} AS psi_category FROM ({PSI_CATEGORICAL})"
)
