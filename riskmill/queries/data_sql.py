"""DuckDB SQL for views shared by several queries, written for readability rather than performance."""

FEED_NAMES = (
    "features_attributes",
    "features_financials",
    "feature_clickstream",
    "lms_loan_daily",
)
MEASURES = tuple(f"fe_{index}" for index in range(1, 21))


def render_each(template: str, items, separator: str = ", ") -> str:
    """Render the template once per item, substituting the item for each ``@``, and join the results."""
    return separator.join(template.replace("@", str(item)) for item in items)


def render_union(template: str, items) -> str:
    """Render a query template once per item and combine the queries with ``UNION ALL``."""
    return render_each(f"({template})", items, " UNION ALL ")


def add_months(date_expr: str, months: int) -> str:
    """Return SQL that adds calendar months to a date."""
    return f"({date_expr} + to_months({months}))::DATE"


def trunc_month(date_expr: str) -> str:
    """Return SQL that truncates a date to the first day of its month."""
    return f"date_trunc('month', {date_expr})::DATE"


def parse_decimal(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses a string as a decimal number, yielding null for invalid input."""
    pattern = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS {sql_type}) END)"


def parse_date(expr: str) -> str:
    """Return SQL that parses an ISO date, ignoring an optional time suffix and yielding null for invalid input."""
    pattern = r"\d{4}-\d{2}-\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(left({expr}, 10) AS DATE) END)"


def known(number: str) -> str:
    """Return SQL that casts a number to double and converts NaN to null."""
    return f"(CASE WHEN NOT isnan({number}::DOUBLE) THEN {number}::DOUBLE END)"


LOANS = """
SELECT DISTINCT customer_id, loan_start_date FROM lms_loan_daily
WHERE customer_id IS NOT NULL AND loan_start_date IS NOT NULL
"""

IS_OVERDUE = "coalesce(overdue_amt > 0, false)"

IN_CLICK_WINDOW = f"""
c.customer_id = l.customer_id
AND c.snapshot_date >= {add_months("l.loan_start_date", -3)} AND c.snapshot_date < l.loan_start_date
"""

READY_MONTHS = f"""
SELECT (present + to_months(ahead::INT))::DATE AS ready_month
FROM (SELECT DISTINCT {trunc_month("snapshot_date")} AS present FROM feature_clickstream WHERE snapshot_date IS NOT NULL),
     unnest([1, 2, 3]) AS t(ahead)
GROUP BY 1 HAVING count(*) = 3
"""

LOAN_OUTCOMES = f"""
SELECT customer_id, loan_start_date, max({IS_OVERDUE})::INT AS label FROM lms_loan_daily
WHERE customer_id IS NOT NULL AND installment_num <= 4 AND snapshot_date = {add_months("loan_start_date", 4)}
GROUP BY ALL
"""

FINANCIALS = """
SELECT * REPLACE (nullif(credit_mix, '_') AS credit_mix, nullif(payment_behaviour, '!@9#%8') AS payment_behaviour)
FROM features_financials WHERE customer_id IS NOT NULL
"""

SAVED_BASELINES = """
SELECT folder, card_json ->> 'model_version' AS model_version, feature,
    list_position(
        [(name ->> '$') || if(json_type(name) = 'VARCHAR', '', NULL)
         FOR name IN json_extract(card_json, '$.monitoring.top_features_for_PSI[*]')], feature)::INT AS feature_rank,
    [try_cast(number ->> '$' AS DOUBLE) FOR number IN json_extract(entry, '$.quantiles[*]')] AS deciles
FROM (
    SELECT folder, card_json, unnest(json_keys(card_json, '$.monitoring.baseline_feature_stats')) AS feature,
        unnest(json_extract(card_json, '$.monitoring.baseline_feature_stats.*')) AS entry
    FROM (SELECT folder, if(try(json_type(card_json)) = 'OBJECT', card_json, NULL) AS card_json FROM baseline_cards))
WHERE json_array_length(entry, '$.quantiles') = 9
    AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(entry, '$.quantiles[*]'))
"""
