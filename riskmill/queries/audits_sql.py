"""DuckDB reference SQL for the queries in ``audits``."""

from riskmill.feeds import FEEDS
from riskmill.queries.data_sql import (
    FEED_NAMES,
    IN_CLICK_WINDOW,
    LOANS,
    parse_date,
    parse_decimal,
    render_each,
    trunc_month,
    add_months,
)
from riskmill.queries.features_sql import LOAN_TYPES
from riskmill.queries.loading_sql import SILVER_FINANCIALS, SPLIT_LINES

_EXPECTED_COLUMNS = " ".join(
    f"WHEN '{feed.file_name}' THEN {list(feed.columns)}" for feed in FEEDS.values()
)

FEED_FILE_AUDIT = f"""
WITH lines AS ({SPLIT_LINES}),
headers AS (SELECT *, CASE file_name {_EXPECTED_COLUMNS} ELSE [] END AS expected FROM lines WHERE line_no = 0),
dated AS (
    SELECT h.file_id, h.file_name, h.fields AS header, h.expected, d.line_no, d.fields,
        {parse_date("d.fields[list_position(h.fields, 'snapshot_date')]")} AS line_date
    FROM headers h LEFT JOIN lines d ON d.file_id = h.file_id AND d.line_no <> 0 AND d.line_text <> '')
SELECT file_id, file_name, list_contains(header, 'snapshot_date') AS accepted,
    list_sort([c FOR c IN expected IF NOT list_contains(header, c)]) AS missing_columns,
    list_sort(list_distinct([c FOR c IN header IF NOT list_contains(expected, c)])) AS extra_columns,
    count(line_no) AS data_lines, count(*) FILTER (len(fields) <> len(header)) AS ragged_lines,
    count(line_no) - count(line_date) AS undated_lines, min(line_date) AS first_date, max(line_date) AS last_date
FROM dated GROUP BY file_id, file_name, header, expected
"""


def _duplicate_keys_sql(feed: str) -> str:
    start_date_expr = "loan_start_date" if feed == "lms_loan_daily" else "NULL::DATE"
    return f"""
    SELECT '{feed}' AS feed, customer_id, {start_date_expr} AS loan_start_date, snapshot_date,
        count(*) AS row_count, count(DISTINCT t) AS distinct_rows
    FROM {feed} t WHERE {render_each("t.@ IS NOT NULL", FEEDS[feed].key, " AND ")}
    GROUP BY ALL HAVING count(*) > 1
    """


DUPLICATE_KEY_AUDIT = " UNION ALL ".join(map(_duplicate_keys_sql, FEED_NAMES))


def _cleaning_impact_sql(
    feed: str, column: str, low: int | str = "NULL", high: int | str = "NULL"
) -> str:
    return f"""
    SELECT '{column}' AS variable, snapshot_date, count(*) AS row_count,
        count(*) - count(raw) AS missing_count, count(raw) - count(number) AS unreadable_count,
        count(*) FILTER (number < {low}) AS below_min_count, count(*) FILTER (number > {high}) AS capped_count,
        count(number) - count(*) FILTER (number < {low} OR number > {high}) AS kept_count
    FROM (SELECT snapshot_date, {column} AS raw, {parse_decimal(f"replace({column}, '_', '')")} AS number
          FROM {feed} WHERE customer_id IS NOT NULL)
    GROUP BY snapshot_date
    """


CLEANING_IMPACT = " UNION ALL ".join(
    [
        _cleaning_impact_sql("features_attributes", "age", 0, 120),
        _cleaning_impact_sql("features_financials", "num_bank_accounts", 0, 11),
        _cleaning_impact_sql("features_financials", "num_credit_card", high=11),
        _cleaning_impact_sql("features_financials", "interest_rate", high=34),
        _cleaning_impact_sql("features_financials", "num_of_delayed_payment", high=28),
        _cleaning_impact_sql("features_financials", "annual_income"),
        _cleaning_impact_sql("features_financials", "outstanding_debt"),
    ]
)


def _date_range_sql(feed: str, column: str = "snapshot_date") -> str:
    return f"""
    SELECT '{feed}' AS feed, '{column}' AS column_name, min({column}) AS first_date, max({column}) AS last_date,
        count(*) AS row_count, count(*) - count({column}) AS null_count,
        count(DISTINCT {trunc_month(column)}) AS month_count,
        coalesce(date_diff('month', first_date, last_date) + 1 - month_count, 0) AS gap_count
    FROM {feed}
    """


FEED_DATE_RANGES = " UNION ALL ".join(
    [
        *map(_date_range_sql, FEED_NAMES),
        _date_range_sql("lms_loan_daily", "loan_start_date"),
    ]
)

GOLD_MONTH_READINESS = f"""
WITH needed AS (
    SELECT snapshot_date, (snapshot_date - to_months(back::INT))::DATE AS click_month
    FROM (SELECT DISTINCT snapshot_date FROM lms_loan_daily WHERE day(snapshot_date) = 1), unnest([1, 2, 3]) t(back)),
present AS (SELECT {trunc_month("snapshot_date")} AS click_month, count(*) AS n FROM feature_clickstream GROUP BY 1)
SELECT snapshot_date, count(n) = 3 AS ready,
    coalesce(list(click_month ORDER BY click_month) FILTER (n IS NULL), []) AS missing_months,
    coalesce(sum(n), 0)::BIGINT AS click_rows
FROM needed LEFT JOIN present USING (click_month) GROUP BY 1
"""

FEATURE_COVERAGE = f"""
SELECT {trunc_month("loan_start_date")} AS start_month, count(*) AS loan_count,
    count(*) FILTER (attributes) AS with_attributes, count(*) FILTER (financials) AS with_financials,
    count(*) FILTER (attributes AND financials) AS with_both,
    count(*) FILTER (clicks) AS with_clicks, count(*) FILTER (last_month) AS with_last_month
FROM (
    SELECT loan_start_date,
        EXISTS (FROM features_attributes a
                WHERE a.customer_id = l.customer_id AND a.snapshot_date = l.loan_start_date) AS attributes,
        EXISTS (FROM features_financials f
                WHERE f.customer_id = l.customer_id AND f.snapshot_date = l.loan_start_date) AS financials,
        EXISTS (FROM feature_clickstream c WHERE {IN_CLICK_WINDOW}) AS clicks,
        EXISTS (FROM feature_clickstream c WHERE c.customer_id = l.customer_id
                AND c.snapshot_date = {add_months("l.loan_start_date", -1)}) AS last_month
    FROM ({LOANS}) l)
GROUP BY 1
"""

UNEXPECTED_LOAN_TYPES = f"""
SELECT loan_type, count(*) AS mention_count, count(DISTINCT customer_id) AS customer_count,
    min(snapshot_date) AS first_seen
FROM (SELECT customer_id, snapshot_date, unnest(type_of_loan_list) AS loan_type FROM ({SILVER_FINANCIALS}))
WHERE loan_type NOT IN ({render_each("'@'", LOAN_TYPES)})
GROUP BY 1
"""
