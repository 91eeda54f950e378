"""DuckDB SQL equivalents of the queries in ``preprocessing``."""

from riskmill.queries.data_sql import (
    FINANCIALS,
    parse_decimal,
    render_each,
    known,
    render_union,
)
from riskmill.queries.features_sql import (
    FEATURES,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    with_click_columns,
)
from riskmill.queries.preprocessing import CATEGORICAL, NUMERIC
from riskmill.queries.splits_sql import LAGGED_TRAINING_SET

_IN_TRAINING = "snapshot_date BETWEEN DATE '2023-05-01' AND DATE '2023-10-01'"
_FINANCIALS_CTES = (
    f"WITH figures AS ({FINANCIALS}), train AS (FROM figures WHERE {_IN_TRAINING})"
)
_MEDIAN_IMPUTED = render_each(
    f"coalesce({known('@')}, (SELECT median({known('@')}) FROM train)) AS @", NUMERIC
)
_MODE = "(SELECT @ FROM train WHERE @ IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"

IMPUTE_MEDIAN_MODE = f"""
{_FINANCIALS_CTES} SELECT customer_id, snapshot_date, {_MEDIAN_IMPUTED}, {render_each(f"coalesce(@, {_MODE}) AS @", CATEGORICAL)}
FROM figures
"""

_STANDARDIZED = f"""
(@ - avg(@) FILTER ({_IN_TRAINING}) OVER ())
/ coalesce(nullif(stddev_pop(@) FILTER ({_IN_TRAINING}) OVER (), 0), 1) AS @
"""

STANDARD_SCALE = f"SELECT customer_id, snapshot_date, {render_each(_STANDARDIZED, NUMERIC)} FROM ({IMPUTE_MEDIAN_MODE})"

ONE_HOT_BY_FREQUENCY = f"""
WITH applicants AS (
    SELECT customer_id, snapshot_date, coalesce(nullif(occupation, '_______'), 'Unknown') AS occupation
    FROM features_attributes WHERE customer_id IS NOT NULL),
counted AS (SELECT occupation, count(*) AS n FROM applicants WHERE {_IN_TRAINING} GROUP BY 1)
SELECT customer_id, snapshot_date, occupation, (list_position(vocabulary, occupation) - 1)::INT AS slot,
    if(slot IS NULL, NULL, 'occupation_' || translate(occupation, ' /-', '___')) AS indicator_name,
    [(v = occupation)::INT::DOUBLE FOR v IN vocabulary] AS indicators
FROM (SELECT *, (SELECT coalesce(list(occupation ORDER BY n DESC, occupation), []) FROM counted) AS vocabulary
      FROM applicants)
"""

_VOCABULARY = "(SELECT coalesce(list(@ ORDER BY @ NULLS LAST), []) FROM (SELECT DISTINCT @ FROM train)) AS @_values"
_INDICATORS = "[(v IS NOT DISTINCT FROM @)::INT FOR v IN @_values]"

ONE_HOT_SORTED = f"""
{_FINANCIALS_CTES}
SELECT customer_id, snapshot_date, {render_each("@", CATEGORICAL)}, {render_each(_INDICATORS, CATEGORICAL, " || ")} AS indicators
FROM (SELECT *, {render_each(_VOCABULARY, CATEGORICAL)} FROM figures)
"""

BASELINE_DECILES = f"""
{_FINANCIALS_CTES}, observed AS (
    {render_union(f"SELECT '@' AS variable, {known('@')} AS x FROM train", [*NUMERIC, "total_emi_per_month"])}
    UNION ALL SELECT 'outstanding_debt', {parse_decimal("replace(outstanding_debt, '_', '')")} FROM train)
SELECT variable, unnest(range(1, 10))::INT AS decile, unnest(deciles) AS decile_value, value_count
FROM (SELECT variable, quantile_cont(x, [{render_each("0.@", range(1, 10))}]) AS deciles, count(x) AS value_count
      FROM observed WHERE x IS NOT NULL GROUP BY 1)
"""

_COLUMNS_WITH_IMPUTATION_RULE = [
    "age",
    "num_bank_accounts",
    "changed_credit_limit",
    "monthly_balance",
]
_TRAINING_SET = f"""
WITH training_set AS MATERIALIZED ({with_click_columns(LAGGED_TRAINING_SET)}),
train AS (FROM training_set WHERE split = 'train')
"""
_NON_NULL_COUNTS = ", ".join(
    f"count({name if name in TEXT_FEATURES else known(name)})" for name in FEATURES
)

NULL_DISCOVERY = f"""
{_TRAINING_SET}
SELECT column_name, if(list_contains({TEXT_FEATURES}, column_name), 'categorical', 'numeric') AS kind, train_rows,
    train_rows - filled AS null_count, list_contains({TEXT_FEATURES + _COLUMNS_WITH_IMPUTATION_RULE}, column_name) AS configured,
    null_count > 0 AND NOT configured AS auto_handled
FROM (SELECT unnest({FEATURES}) AS column_name, count(*) AS train_rows, unnest([{_NON_NULL_COUNTS}]) AS filled
      FROM train)
"""


def _design_matrix_sql(imputed_expr: str) -> str:
    return f"""
    {_TRAINING_SET},
    cells AS (
        SELECT customer_id, loan_start_date, split, unnest({NUMERIC_FEATURES}) AS feature,
            unnest([{", ".join(map(known, NUMERIC_FEATURES))}]) AS x
        FROM training_set),
    fitted AS (
        SELECT feature, coalesce(median(x) FILTER (split = 'train'), 0) AS fill,
            list_contains({_COLUMNS_WITH_IMPUTATION_RULE}, feature) OR bool_or(split = 'train' AND x IS NULL) AS leads,
            coalesce(list_position({_COLUMNS_WITH_IMPUTATION_RULE}, feature), 4 + list_position({NUMERIC_FEATURES}, feature)) AS place
        FROM cells GROUP BY 1),
    moments AS (
        SELECT *, coalesce(x, fill) AS filled, avg(filled) FILTER (split = 'train') OVER alike AS mean,
            stddev_pop(filled) FILTER (split = 'train') OVER alike AS sd
        FROM cells JOIN fitted USING (feature) WINDOW alike AS (PARTITION BY feature)),
    numbers AS (
        SELECT customer_id, loan_start_date, list({imputed_expr} ORDER BY place) FILTER (leads) AS first_group,
            list(filled ORDER BY place) FILTER (NOT leads) AS third_group
        FROM moments GROUP BY 1, 2)
    SELECT customer_id, loan_start_date, split, label,
        first_group || ({render_each(_INDICATORS, TEXT_FEATURES, " || ")})::DOUBLE[] || third_group AS features
    FROM (SELECT *, {render_each(_VOCABULARY, TEXT_FEATURES)} FROM training_set)
    JOIN numbers USING (customer_id, loan_start_date)
    """


DESIGN_MATRIX = _design_matrix_sql("filled")

SCALED_DESIGN_MATRIX = _design_matrix_sql(
    "(filled - coalesce(mean, 0)) / coalesce(nullif(sd, 0), 1)"
)
