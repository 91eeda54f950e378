"""DuckDB SQL equivalents of the ``features`` queries."""

from riskmill.feeds import ATTRIBUTES_FEED, FINANCIALS_FEED
from riskmill.operators.features import loan_type_columns
from riskmill.queries.data_sql import (
    IN_CLICK_WINDOW,
    LOANS,
    MEASURES,
    READY_MONTHS,
    render_each,
    add_months,
)
from riskmill.queries.loading_sql import (
    SILVER_ATTRIBUTES,
    SILVER_CLICKSTREAM,
    SILVER_FINANCIALS,
)
from riskmill.settings import DEFAULTS

LOAN_TYPES = loan_type_columns(DEFAULTS.features)
_APPLICATION_COLUMNS = [*DEFAULTS.features.attributes, *DEFAULTS.features.financials]
STATIC_COLUMNS = [name for name in _APPLICATION_COLUMNS if name != "type_of_loan_list"]
CLICK_COLUMNS = {
    template.replace("@", measure): f"{array_column}[{position}]"
    for template, array_column in (
        ("avg_@_l3m", "click_avgs"),
        ("sum_@_l3m", "click_sums"),
        ("@_lm", "click_last_month"),
    )
    for position, measure in enumerate(MEASURES, 1)
}
FEATURES = [*STATIC_COLUMNS, *CLICK_COLUMNS, *LOAN_TYPES.values()]
TEXT_FEATURES = list(DEFAULTS.features.categorical)
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]

_LOAN_TYPE_FLAGS = ", ".join(
    f"list_contains(if(len(type_of_loan_list) > 0, type_of_loan_list, ['No_Loan']), '{loan_type}')::INT AS {column}"
    for loan_type, column in LOAN_TYPES.items()
)


def with_click_columns(source_sql: str) -> str:
    """Return SQL that replaces the three click arrays with the 60 individual click feature columns."""
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in CLICK_COLUMNS.items())
    return f"SELECT * EXCLUDE (click_avgs, click_sums, click_last_month), {select_list} FROM ({source_sql})"


def _deduplicate_snapshots(source_sql: str, columns) -> str:
    order_by = render_each("@ NULLS FIRST", columns)
    return f"FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY {order_by}) = 1"


def _static_features_sql(loans_sql: str) -> str:
    """Return SQL for static loan features. Here and below, ``loans_sql`` must select the loan key and ``run_month``."""
    return f"""
    SELECT l.*, {render_each("@", _APPLICATION_COLUMNS)}
    FROM ({loans_sql}) l LEFT JOIN (
        FROM ({_deduplicate_snapshots(SILVER_ATTRIBUTES, ATTRIBUTES_FEED.columns)})
        JOIN ({_deduplicate_snapshots(SILVER_FINANCIALS, FINANCIALS_FEED.columns)}) USING (customer_id, snapshot_date)) s
    ON s.customer_id = l.customer_id AND s.snapshot_date = l.loan_start_date AND s.snapshot_date = l.run_month
    """


def _click_features_sql(loans_sql: str, click_predicate: str = "true") -> str:
    last_month_filter = f"FILTER (c.is_smallest AND c.snapshot_date = {add_months('l.loan_start_date', -1)})"
    row_number_expr = f"row_number() OVER (PARTITION BY customer_id, snapshot_date ORDER BY {render_each('@ NULLS FIRST', MEASURES)})"
    return f"""
    SELECT l.customer_id, l.loan_start_date, l.run_month,
        [{render_each("coalesce(avg(c.@), 0)", MEASURES)}] AS click_avgs,
        [{render_each("coalesce(sum(c.@), 0)", MEASURES)}] AS click_sums,
        [{render_each(f"coalesce(max(c.@) {last_month_filter}, 0)::FLOAT", MEASURES)}] AS click_last_month
    FROM ({loans_sql}) l
    LEFT JOIN (SELECT *, {row_number_expr} = 1 AS is_smallest FROM ({SILVER_CLICKSTREAM})) c ON {IN_CLICK_WINDOW} AND {click_predicate}
    GROUP BY 1, 2, 3
    """


def _feature_store_sql(loans_sql: str, click_predicate: str = "true") -> str:
    return f"""
    SELECT customer_id, loan_start_date, run_month AS snapshot_date, {render_each("@", STATIC_COLUMNS)},
        click_avgs, click_sums, click_last_month, {_LOAN_TYPE_FLAGS}
    FROM ({_static_features_sql(loans_sql)})
    JOIN ({_click_features_sql(loans_sql, click_predicate)}) USING (customer_id, loan_start_date, run_month)
    """


def _with_start_as_run_month(loans_sql: str) -> str:
    return f"SELECT *, loan_start_date AS run_month FROM ({loans_sql})"


LOAN_STATIC_FEATURES = f"SELECT * EXCLUDE (run_month) FROM ({_static_features_sql(_with_start_as_run_month(LOANS))})"

LOAN_CLICK_FEATURES = f"SELECT * EXCLUDE (run_month) FROM ({_click_features_sql(_with_start_as_run_month(LOANS))})"

LOAN_TYPE_FLAGS = f"SELECT customer_id, snapshot_date, num_of_loan, {_LOAN_TYPE_FLAGS} FROM ({SILVER_FINANCIALS})"

GOLD_FEATURE_STORE = _feature_store_sql(
    _with_start_as_run_month(
        f"{LOANS} AND loan_start_date = snapshot_date AND snapshot_date IN ({READY_MONTHS})"
    )
)

_LOADED_BY_RUN = f"c.snapshot_date IN ({', '.join(add_months('l.run_month', -lag) for lag in (1, 2, 3))})"

ACTIVE_FEATURE_STORE = _feature_store_sql(
    f"""
    SELECT DISTINCT customer_id, loan_start_date, run_month
    FROM (SELECT *, snapshot_date AS run_month FROM lms_loan_daily) l
    WHERE customer_id IS NOT NULL AND loan_start_date IS NOT NULL AND day(run_month) = 1
        AND (SELECT count(DISTINCT c.snapshot_date) FROM feature_clickstream c WHERE {_LOADED_BY_RUN}) = 3
    """,
    _LOADED_BY_RUN,
)

ACTIVE_BOOK_FEATURES = (
    f"FROM ({ACTIVE_FEATURE_STORE}) WHERE snapshot_date = DATE '2024-06-01'"
)
