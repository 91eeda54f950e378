"""DuckDB SQL equivalents of the queries in ``portfolio``."""

from riskmill.queries.data_sql import (
    IN_CLICK_WINDOW,
    IS_OVERDUE,
    LOAN_OUTCOMES,
    LOANS,
    trunc_month,
    add_months,
)

COHORT_DEFAULT_ACTIVITY = f"""
WITH activity AS (
    SELECT l.customer_id, l.loan_start_date, coalesce(avg(c.fe_1), 0) AS activity
    FROM ({LOANS}) l LEFT JOIN feature_clickstream c ON {IN_CLICK_WINDOW} GROUP BY 1, 2)
SELECT {trunc_month("loan_start_date")} AS start_month, count(*) AS loan_count, count(label) AS mature_count,
    count(*) FILTER (label = 1) AS default_count, avg(label) AS default_rate,
    avg(activity) FILTER (label IS NOT NULL) AS mean_activity
FROM activity LEFT JOIN ({LOAN_OUTCOMES}) USING (customer_id, loan_start_date) GROUP BY 1
"""

LATE_ONSET_CUSTOMERS = """
SELECT k::INT AS k, customer_id, min(installment_num) FILTER (overdue_amt > 0) AS first_overdue_installment
FROM lms_loan_daily, unnest([4, 5]) t(k) WHERE customer_id IS NOT NULL
GROUP BY k, customer_id
HAVING bool_and(coalesce(overdue_amt = 0, false)) FILTER (installment_num < k)
    AND bool_or(overdue_amt > 0) FILTER (installment_num >= k)
"""

_EVER_OVERDUE_COUNT = (
    "(SELECT count(DISTINCT customer_id) FROM lms_loan_daily WHERE overdue_amt > 0)"
)

LATE_ONSET_SHARE = f"""
SELECT *, 100 * late_count / nullif(customer_count, 0) AS pct_of_all,
    100 * late_count / nullif(overdue_count, 0) AS pct_of_overdue
FROM (
    SELECT t.k::INT AS k, (SELECT count(*) FROM ({LATE_ONSET_CUSTOMERS}) o WHERE o.k = t.k) AS late_count,
        (SELECT count(DISTINCT customer_id) FROM lms_loan_daily) AS customer_count,
        {_EVER_OVERDUE_COUNT} AS overdue_count
    FROM unnest([4, 5]) t(k))
"""

OVERDUE_CAPTURE = f"""
SELECT *, captured_count / nullif(ever_overdue_count, 0) AS capture_rate FROM (
    SELECT installment_num,
        (SELECT count(DISTINCT customer_id) FROM lms_loan_daily r
         WHERE r.overdue_amt > 0 AND r.installment_num <= i.installment_num) AS captured_count,
        {_EVER_OVERDUE_COUNT} AS ever_overdue_count
    FROM (SELECT DISTINCT installment_num FROM lms_loan_daily
          WHERE customer_id IS NOT NULL AND installment_num IS NOT NULL) i)
"""

ACTIVE_COHORT_SIZES = """
SELECT snapshot_date, loan_start_date, loan_count,
    loan_count / sum(loan_count) OVER (PARTITION BY snapshot_date) AS book_share,
    overdue_count, overdue_count / loan_count AS overdue_rate
FROM (
    SELECT snapshot_date, loan_start_date, count(DISTINCT customer_id) AS loan_count,
        count(DISTINCT customer_id) FILTER (overdue_amt > 0) AS overdue_count
    FROM lms_loan_daily WHERE customer_id IS NOT NULL AND loan_start_date IS NOT NULL AND snapshot_date IS NOT NULL
    GROUP BY ALL)
"""

VINTAGE_OVERDUE_CURVES = f"""
WITH aged AS (
    SELECT *, {trunc_month("loan_start_date")} AS start_month, date_diff('month', loan_start_date, snapshot_date) AS age
    FROM lms_loan_daily WHERE customer_id IS NOT NULL AND age >= 0),
points AS (SELECT start_month, unnest(range(max(age) + 1))::INT AS months_on_book FROM aged GROUP BY 1)
SELECT start_month, months_on_book, count(DISTINCT (customer_id, loan_start_date)) AS loan_count,
    count(DISTINCT (customer_id, loan_start_date)) FILTER ({IS_OVERDUE} AND age <= months_on_book) AS overdue_count,
    overdue_count / loan_count AS overdue_rate
FROM points JOIN aged USING (start_month) GROUP BY start_month, months_on_book
"""

OVERDUE_ROLL_RATES = f"""
WITH states AS (
    SELECT customer_id, loan_start_date, {trunc_month("snapshot_date")} AS snapshot_month, bool_or({IS_OVERDUE}) AS overdue
    FROM lms_loan_daily GROUP BY ALL)
SELECT b.snapshot_month, count(*) FILTER (NOT a.overdue) AS were_current,
    count(*) FILTER (NOT a.overdue AND b.overdue) AS fell_overdue, count(*) FILTER (a.overdue) AS were_overdue,
    count(*) FILTER (a.overdue AND NOT b.overdue) AS cured,
    fell_overdue / nullif(were_current, 0) AS entry_rate, cured / nullif(were_overdue, 0) AS cure_rate
FROM states a JOIN states b USING (customer_id, loan_start_date)
WHERE b.snapshot_month = {add_months("a.snapshot_month", 1)} GROUP BY 1
"""

LABEL_DEFINITION_AGREEMENT = f"""
SELECT start_month, outcome, count(*) AS loan_count, count(*) / sum(count(*)) OVER (PARTITION BY start_month) AS share
FROM (
    SELECT {trunc_month("loan_start_date")} AS start_month,
        CASE WHEN label = 1 THEN 'caught'
            WHEN bool_or({IS_OVERDUE} AND snapshot_date < {add_months("loan_start_date", 4)}) THEN 'cured'
            WHEN bool_or({IS_OVERDUE}) THEN 'later' ELSE 'clean' END AS outcome
    FROM ({LOAN_OUTCOMES}) JOIN lms_loan_daily USING (customer_id, loan_start_date)
    GROUP BY customer_id, loan_start_date, label)
GROUP BY start_month, outcome
"""

# The exact counts that ``approx_overdue_customers`` estimates.
CUSTOMERS_BY_MONTH = f"""
WITH dated AS (
    SELECT *, {trunc_month("snapshot_date")} AS snapshot_month FROM lms_loan_daily
    WHERE customer_id IS NOT NULL AND snapshot_date IS NOT NULL)
SELECT snapshot_month, count(*) AS row_count, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) FILTER (overdue_amt > 0) AS overdue_customers,
    (SELECT count(DISTINCT customer_id) FROM dated e
     WHERE e.overdue_amt > 0 AND e.snapshot_month <= m.snapshot_month) AS ever_overdue_customers
FROM dated m GROUP BY snapshot_month
"""
