"""DuckDB SQL equivalents of the queries in ``scoring``."""

from riskmill.queries.data_sql import parse_date, render_each, add_months
from riskmill.queries.features_sql import (
    GOLD_FEATURE_STORE,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    with_click_columns,
)
from riskmill.queries.labels_sql import GOLD_LABEL_STORE
from riskmill.queries.performance_sql import PREDICTION_OUTCOMES, ranking_metrics_sql

_NUMBER_CASES = render_each("WHEN '@' THEN @::DOUBLE", NUMERIC_FEATURES, " ")
_TEXT_CASES = render_each("WHEN '@' THEN @", TEXT_FEATURES, " ")
_SCORED_LOANS = f"FROM ({with_click_columns(GOLD_FEATURE_STORE)}) WHERE snapshot_date >= DATE '2024-06-01'"

_INPUT_VALUES = f"""
SELECT customer_id, loan_start_date, snapshot_date, input_no,
    CASE input_kind
        WHEN 'imputed' THEN coalesce(nullif(CASE source_column {_NUMBER_CASES} END, 'NaN'::DOUBLE), fill_value)
        WHEN 'indicator' THEN (CASE source_column {_TEXT_CASES} END IS NOT DISTINCT FROM category)::INT
        ELSE CASE source_column {_NUMBER_CASES} ELSE 0 END
    END AS x
FROM (SELECT *, unnest((SELECT list(input_no) FROM model_inputs)) AS input_no {_SCORED_LOANS})
JOIN model_inputs USING (input_no)
"""

ALIGN_TO_MODEL_INPUTS = f"""
SELECT customer_id, loan_start_date, snapshot_date, list(x ORDER BY input_no) AS inputs
FROM ({_INPUT_VALUES}) GROUP BY ALL
"""

SCORE_NEW_LOANS = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({_INPUT_VALUES}),
walk AS (
    SELECT customer_id, loan_start_date, unnest((SELECT list(DISTINCT tree_no) FROM model_trees)) AS tree_no,
        0::BIGINT AS node_no
    FROM (SELECT DISTINCT customer_id, loan_start_date FROM inputs)
    UNION ALL
    SELECT w.customer_id, w.loan_start_date, w.tree_no,
        if(coalesce(i.x < n.node_value, n.null_goes_left), n.left_no, n.right_no)
    FROM walk w JOIN model_trees n ON n.tree_no = w.tree_no AND n.node_no = w.node_no AND n.left_no <> -1
    LEFT JOIN inputs i
        ON i.customer_id = w.customer_id AND i.loan_start_date = w.loan_start_date AND i.input_no = n.input_no)
SELECT customer_id, loan_start_date, loan_start_date AS snapshot_date,
    1 / (1 + exp(-sum(node_value))) AS prediction_score,
    (SELECT card_json ->> 'model_version' FROM model_cards WHERE folder = 'deployed_model') AS model_version
FROM walk JOIN model_trees USING (tree_no, node_no) WHERE left_no = -1
GROUP BY customer_id, loan_start_date
"""

MODEL_INPUT_AUDIT = f"""
SELECT source_column, snapshot_date, count(*) AS row_count,
    list_contains({[*TEXT_FEATURES, *NUMERIC_FEATURES]}, source_column) AS in_store,
    count(*) FILTER (x IS NULL AND t IS NULL) AS missing_count,
    count(t) FILTER (NOT list_contains(categories, t)) AS unseen_count
FROM (
    SELECT *, CASE source_column {_NUMBER_CASES} END AS x, CASE source_column {_TEXT_CASES} END AS t
    FROM (SELECT *, unnest((SELECT list(DISTINCT source_column) FROM model_inputs)) AS source_column {_SCORED_LOANS}))
LEFT JOIN (SELECT source_column, list(category) AS categories FROM model_inputs WHERE input_kind = 'indicator'
           GROUP BY 1) USING (source_column)
GROUP BY source_column, snapshot_date
"""

CHAMPION_CHALLENGER = ranking_metrics_sql(
    f"""
    SELECT snapshot_date, label, unnest(['stored', 'issued']) AS scorer,
        unnest([round(max(s.prediction_score), 12), max(i.prediction_score)]) AS prediction_score
    FROM ({SCORE_NEW_LOANS}) s JOIN ({PREDICTION_OUTCOMES}) i USING (customer_id, snapshot_date)
    GROUP BY customer_id, snapshot_date, label
    """,
    "snapshot_date, scorer",
)


def candidate_scores_sql(loans_sql: str) -> str:
    """Return SQL that scores each feature row with the candidate model named in its ``folder`` column.

    The output columns are ``folder, customer_id, loan_start_date, prediction_score``.
    """
    return f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT folder, customer_id, loan_start_date, input_no,
            CASE input_kind
                WHEN 'imputed' THEN
                    (coalesce(nullif(CASE source_column {_NUMBER_CASES} END, 'NaN'::DOUBLE), fill_value)
                     - coalesce(scale_mean, 0)) / coalesce(nullif(scale_sd, 0), 1)
                WHEN 'indicator' THEN (CASE source_column {_TEXT_CASES} END IS NOT DISTINCT FROM category)::INT
                ELSE CASE source_column {_NUMBER_CASES} ELSE 0 END
            END AS x
        FROM ({loans_sql}) JOIN candidate_inputs USING (folder)),
    walk AS (
        SELECT folder, customer_id, loan_start_date, tree_no, node_no
        FROM (SELECT DISTINCT folder, customer_id, loan_start_date FROM vectors) JOIN candidate_trees USING (folder)
        WHERE node_no = 0
        UNION ALL
        SELECT folder, customer_id, loan_start_date, tree_no,
            if(coalesce(x < node_value, null_goes_left), left_no, right_no)
        FROM walk JOIN candidate_trees USING (folder, tree_no, node_no)
        LEFT JOIN vectors USING (folder, customer_id, loan_start_date, input_no)
        WHERE left_no <> -1)
    SELECT folder, customer_id, loan_start_date, 1 / (1 + exp(-sum(node_value ORDER BY tree_no))) AS prediction_score
    FROM walk JOIN candidate_trees USING (folder, tree_no, node_no) WHERE left_no = -1
    GROUP BY folder, customer_id, loan_start_date
    """


_SHADOW_SCORING_LOANS = f"""
FROM ({with_click_columns(GOLD_FEATURE_STORE)})
JOIN (SELECT DISTINCT folder FROM candidate_trees) ON snapshot_date > {parse_date("replace(folder, '_', '-')")}
"""

CANDIDATE_SHADOW_METRICS = f"""
WITH scored AS MATERIALIZED (
    SELECT folder, loan_start_date AS snapshot_date, label, prediction_score
    FROM ({candidate_scores_sql(_SHADOW_SCORING_LOANS)}) JOIN ({GOLD_LABEL_STORE}) labels USING (customer_id, loan_start_date)
    WHERE labels.snapshot_date = {add_months("loan_start_date", 4)})
SELECT folder, snapshot_date, unnest(['auc', 'ks', 'f1']) AS metric, row_count, positive_count,
    unnest([auc, ks, f1]) AS metric_value
FROM ({ranking_metrics_sql("FROM scored", "folder, snapshot_date")})
JOIN (SELECT folder, snapshot_date, coalesce(2 * sum(flagged * label) / nullif(sum(flagged + label), 0), 0) AS f1
      FROM (SELECT *, (prediction_score > 0.5)::INT AS flagged FROM scored) GROUP BY ALL) USING (folder, snapshot_date)
"""
