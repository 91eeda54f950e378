"""DuckDB SQL equivalents of the queries in ``labels``."""

from riskmill.queries.data_sql import IS_OVERDUE, READY_MONTHS, add_months

IS_LABEL_ROW = f"""
customer_id IS NOT NULL AND installment_num <= 4 AND snapshot_date >= {add_months("loan_start_date", 4)}
"""

GOLD_LABEL_STORE = f"""
SELECT customer_id, loan_start_date, snapshot_date, max({IS_OVERDUE})::INT AS label, '30dpd_4mob' AS label_def
FROM lms_loan_daily WHERE {IS_LABEL_ROW} AND snapshot_date IN ({READY_MONTHS})
GROUP BY 1, 2, 3
"""

LABEL_CLASS_BALANCE = f"""
SELECT snapshot_date, label, count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date) AS share
FROM ({GOLD_LABEL_STORE}) GROUP BY snapshot_date, label
"""

LABEL_EVER_OVERDUE = f"""
SELECT customer_id, loan_start_date, max({IS_OVERDUE})::INT AS default_flag
FROM lms_loan_daily WHERE customer_id IS NOT NULL AND loan_start_date > DATE '2023-03-01'
GROUP BY ALL
"""

LABEL_RESTATEMENT = f"""
WITH on_time AS (
    SELECT customer_id, loan_start_date, snapshot_date, max({IS_OVERDUE})::INT AS old_label
    FROM lms_loan_daily WHERE {IS_LABEL_ROW} GROUP BY ALL),
late AS (
    SELECT customer_id, loan_start_date, snapshot_date, max({IS_OVERDUE})::INT AS late_label,
        max(received_at) AS last_received_at
    FROM lms_loan_late WHERE {IS_LABEL_ROW} GROUP BY ALL)
SELECT customer_id, loan_start_date, snapshot_date, old_label, late_label AS new_label,
    if(old_label IS NULL, 'added', 'flipped') AS change, last_received_at
FROM late LEFT JOIN on_time USING (customer_id, loan_start_date, snapshot_date)
WHERE old_label IS NULL OR late_label > old_label
"""
