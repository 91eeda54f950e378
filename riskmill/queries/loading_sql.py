"""DuckDB SQL equivalents of the queries in ``loading``."""

from riskmill.feeds import FINANCIALS_FEED
from riskmill.queries.data_sql import (
    IS_OVERDUE,
    MEASURES,
    parse_date,
    parse_decimal,
    render_each,
    trunc_month,
)


def _parse_number(column: str, number_type: str = "FLOAT") -> str:
    return parse_decimal(f"replace({column}, '_', '')", number_type)


def _cap_as_int(expr: str, cap: int) -> str:
    return (
        f"try_cast(trunc(CASE WHEN {expr} > {cap} THEN {cap} ELSE {expr} END) AS INT)"
    )


def _round_to_cents(expr: str) -> str:
    return f"coalesce(round(try_cast({expr}::DOUBLE::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::FLOAT, {expr})"


SILVER_ATTRIBUTES = f"""
SELECT *, (age IS NOT NULL)::INT AS age_valid FROM (
    SELECT * REPLACE (
        CASE WHEN {_parse_number("age", "DOUBLE")} >= 0 THEN {_cap_as_int(_parse_number("age", "DOUBLE"), 120)} END AS age,
        CASE WHEN regexp_full_match(ssn, '[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}') THEN ssn END AS ssn,
        nullif(occupation, '_______') AS occupation)
    FROM features_attributes WHERE customer_id IS NOT NULL)
"""

SILVER_FINANCIALS = rf"""
SELECT * REPLACE (
    {_round_to_cents(_parse_number("annual_income"))} AS annual_income,
    CASE WHEN {_parse_number("num_bank_accounts")} >= 0 THEN {_cap_as_int(_parse_number("num_bank_accounts"), 11)} END
        AS num_bank_accounts,
    {_cap_as_int(_parse_number("num_credit_card"), 11)} AS num_credit_card,
    {_cap_as_int(_parse_number("interest_rate"), 34)} AS interest_rate,
    {_cap_as_int(_parse_number("num_of_delayed_payment"), 28)} AS num_of_delayed_payment,
    len(type_of_loan_list)::INT AS num_of_loan,
    {_round_to_cents(parse_decimal("changed_credit_limit", "FLOAT"))} AS changed_credit_limit,
    try_cast(trunc(num_credit_inquiries) AS INT) AS num_credit_inquiries,
    {_parse_number("outstanding_debt")} AS outstanding_debt,
    {parse_decimal("trim(amount_invested_monthly, '_')", "FLOAT")} AS amount_invested_monthly,
    {parse_decimal("monthly_balance", "FLOAT")} AS monthly_balance,
    nullif(credit_mix, '_') AS credit_mix,
    nullif(payment_behaviour, '!@9#%8') AS payment_behaviour,
    {render_each("@::FLOAT AS @", ["monthly_inhand_salary", "credit_utilization_ratio", "total_emi_per_month"])})
FROM (
    SELECT *,
        try_cast(regexp_extract(credit_history_age, '(\d+)\s+Years', 1) AS INT) AS credit_history_years,
        try_cast(regexp_extract(credit_history_age, '(\d+)\s+Months', 1) AS INT) AS credit_history_months,
        try_cast(12::BIGINT * credit_history_years + credit_history_months AS INT) AS credit_history_age_months,
        coalesce(regexp_split_to_array(regexp_replace(type_of_loan, '\band\s+', '', 'g'), ',\s*'), [])
            AS type_of_loan_list
    FROM features_financials WHERE customer_id IS NOT NULL)
"""

SILVER_CLICKSTREAM = f"""
SELECT customer_id, snapshot_date, {render_each("@::FLOAT AS @", MEASURES)}
FROM feature_clickstream WHERE customer_id IS NOT NULL
"""

SILVER_LEDGER = f"""
SELECT * REPLACE ({render_each("@::FLOAT AS @", ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"])}),
    installment_num AS mob, {IS_OVERDUE}::INT AS dpd_flag,
    {trunc_month("loan_start_date")} AS loan_start_month, {trunc_month("snapshot_date")} AS snapshot_month
FROM lms_loan_daily WHERE customer_id IS NOT NULL
"""


def _month_profile_sql(feed: str, silver_sql: str) -> str:
    return f"""(
    WITH month AS (SELECT * FROM ({silver_sql}) WHERE snapshot_date = DATE '2024-06-01')
    SELECT '{feed}' AS feed, column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR[]' THEN 'array<string>'
            ELSE lower(column_type) END AS data_type,
        (SELECT count(*) FROM month) AS row_count, (SELECT count(*) FROM month) - filled AS null_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM month) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    JOIN (UNPIVOT (SELECT min(typeof(COLUMNS(*))) FROM month) ON COLUMNS(*) INTO NAME column_name VALUE column_type)
        USING (column_name))
    """


SILVER_MONTHLY_LOAD = " UNION ALL ".join(
    [
        _month_profile_sql("features_attributes", SILVER_ATTRIBUTES),
        _month_profile_sql("features_financials", SILVER_FINANCIALS),
        _month_profile_sql("feature_clickstream", SILVER_CLICKSTREAM),
        _month_profile_sql("lms_loan_daily", SILVER_LEDGER),
    ]
)

SPLIT_LINES = """
SELECT file_id, file_name, line_no, line_text,
    [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
     FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM feed_lines
"""


def _parse_csv_sql(file_name: str, columns: dict[str, str]) -> str:
    def parse_column(name: str, data_type: str) -> str:
        field = f"nullif(d.fields[list_position(h.fields, '{name}')], '')"
        expr_by_type = {
            "string": field,
            "date": parse_date(field),
            "int": rf"CASE WHEN regexp_full_match({field}, '\s*[+-]?\d+\s*') THEN try_cast({field} AS INT) END",
        }
        return f"{expr_by_type.get(data_type) or parse_decimal(field, data_type)} AS {name}"

    return f"""
    WITH lines AS ({SPLIT_LINES})
    SELECT d.file_id, d.line_no, {", ".join(parse_column(name, data_type) for name, data_type in columns.items())}
    FROM lines h JOIN lines d ON d.file_id = h.file_id
    WHERE h.line_no = 0 AND h.file_name = '{file_name}' AND list_contains(h.fields, 'snapshot_date')
        AND d.line_no <> 0 AND d.line_text <> ''
    """


FINANCIALS_CSV_PARSE = _parse_csv_sql(
    "features_financials.csv", dict(FINANCIALS_FEED.columns)
)

CLICKSTREAM_UNION_BY_NAME = _parse_csv_sql(
    "feature_clickstream.csv",
    {
        "customer_id": "string",
        "snapshot_date": "date",
        **dict.fromkeys([*MEASURES, "fe_21"], "float"),
    },
)

LEDGER_MONTH_RERUN = """
SELECT snapshot_date, count(*) AS row_count, count(*) FILTER (overdue_amt > 0) AS overdue_rows,
    coalesce(sum(overdue_amt) FILTER (overdue_amt > 0), 0) AS overdue_total
FROM (
    SELECT snapshot_date, overdue_amt FROM lms_loan_daily
    UNION ALL
    SELECT snapshot_date, overdue_amt FROM lms_loan_late
    WHERE snapshot_date IN (DATE '2024-06-01', DATE '2024-10-01', DATE '2026-01-01'))
GROUP BY ALL
"""
