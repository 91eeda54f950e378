"""DuckDB SQL equivalents of the ``splits`` queries."""

from riskmill.queries.data_sql import LOAN_OUTCOMES, LOANS, READY_MONTHS, add_months
from riskmill.queries.features_sql import GOLD_FEATURE_STORE
from riskmill.queries.labels_sql import GOLD_LABEL_STORE, LABEL_EVER_OVERDUE

CALENDAR_SPLIT = f"""
SELECT customer_id, loan_start_date,
    CASE WHEN age = 0 THEN 'oot' WHEN age <= 3 THEN 'test' WHEN age <= 6 THEN 'val' ELSE 'train' END AS split,
    default_flag
FROM (SELECT *, date_diff('month', loan_start_date, max(loan_start_date) OVER ()) AS age FROM ({LABEL_EVER_OVERDUE}))
WHERE age <= 21
"""

_OPENED_LOANS = f"{LOANS} AND loan_start_date = snapshot_date"

MATURE_TRAINING_MONTHS = f"""
SELECT cutoff, feature_month, {add_months("feature_month", 4)} AS label_month, (10 - recency)::INT AS month_no,
    CASE recency WHEN 1 THEN 'oot' WHEN 2 THEN 'test' WHEN 3 THEN 'val' ELSE 'train' END AS split
FROM (
    WITH cutoffs AS (SELECT DISTINCT snapshot_date AS cutoff FROM ({GOLD_LABEL_STORE}))
    SELECT cutoff, feature_month, count(*) OVER (PARTITION BY cutoff) AS mature,
        row_number() OVER (PARTITION BY cutoff ORDER BY feature_month DESC) AS recency
    FROM cutoffs JOIN (SELECT DISTINCT loan_start_date AS feature_month FROM ({_OPENED_LOANS}))
        ON {add_months("feature_month", 4)} <= cutoff
    WHERE feature_month IN ({READY_MONTHS}) AND {add_months("feature_month", 4)} IN (FROM cutoffs))
WHERE mature >= 9 AND recency <= 9
"""

ROLLING_SPLIT_STATS = f"""
SELECT cutoff, split, min(feature_month) AS first_month, max(feature_month) AS last_month,
    count(label) AS row_count, count(*) FILTER (label = 1) AS positive_count,
    floor(1000 * positive_count / nullif(row_count, 0) + 0.5) / 1000 AS positive_rate
FROM ({MATURE_TRAINING_MONTHS})
LEFT JOIN (FROM ({LOAN_OUTCOMES}) JOIN ({_OPENED_LOANS}) USING (customer_id, loan_start_date))
    ON loan_start_date = feature_month
GROUP BY cutoff, split
"""

LAGGED_TRAINING_SET = f"""
WITH months AS (FROM ({MATURE_TRAINING_MONTHS}) WHERE cutoff <= DATE '2024-05-01' QUALIFY cutoff = max(cutoff) OVER ())
SELECT f.*, l.label, m.split
FROM ({GOLD_FEATURE_STORE}) f
JOIN months m ON m.feature_month = f.snapshot_date
JOIN ({GOLD_LABEL_STORE}) l
    ON l.customer_id = f.customer_id AND l.loan_start_date = f.loan_start_date AND l.snapshot_date = m.label_month
"""
