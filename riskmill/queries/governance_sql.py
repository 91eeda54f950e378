"""DuckDB SQL equivalents of the ``governance`` queries."""

from riskmill.operators.governance import REGISTRY_METRICS
from riskmill.operators.metrics import METRICS
from riskmill.queries.data_sql import (
    SAVED_BASELINES,
    parse_date,
    render_each,
    add_months,
    render_union,
)
from riskmill.queries.drift_sql import STABILITY_REPORT
from riskmill.queries.features_sql import GOLD_FEATURE_STORE, with_click_columns
from riskmill.queries.labels_sql import GOLD_LABEL_STORE
from riskmill.queries.performance_sql import (
    RANKING_METRICS,
    THRESHOLD_METRICS,
    with_breach_flags,
)
from riskmill.queries.scoring_sql import candidate_scores_sql
from riskmill.settings import SPLITS


def _card_string(json_path: str) -> str:
    return f"(card ->> '$.{json_path}')"


def _card_double(json_path: str) -> str:
    return f"try_cast({_card_string(json_path)} AS DOUBLE)"


def _parse_tag_date(expr: str) -> str:
    return parse_date(f"replace({expr}, '_', '-')")


_CARDS = """
WITH cards AS MATERIALIZED (
    SELECT folder, card_json AS card FROM model_cards WHERE try(json_type(card_json)) = 'OBJECT'),
candidates AS (FROM cards WHERE folder <> 'deployed_model'),
deployed AS (FROM cards WHERE folder = 'deployed_model')
"""

_SPLIT_METRICS = ", ".join(
    f'{_card_double(f"results.@.{metric}")} AS "{metric}"' for metric in METRICS
)
_SPLIT_ROW = f"""
SELECT folder, '@' AS split, {_card_string("model_version")} AS model_version,
    {_parse_tag_date(_card_string("training_window[0]"))} AS window_start, {_parse_tag_date(_card_string("training_window[1]"))} AS window_end,
    {_card_double("hp_params.n_estimators")}::INT AS n_estimators, {_card_double("hp_params.max_depth")}::INT AS max_depth,
    {_card_double("hp_params.learning_rate")} AS learning_rate, {_card_double("cv_auc")} AS cv_auc, {_SPLIT_METRICS}
FROM candidates
"""

MODEL_CARD_SCAN = f"{_CARDS} {render_union(_SPLIT_ROW, SPLITS)}"

CANDIDATE_AUC_TREND = f"""
{_CARDS}, stated AS (
    SELECT folder, {render_each(f"nullif({_card_double('results.@.auc')}, 0) AS @", ["oot", "val", "test"])},
        nullif({_card_double("cv_auc")}, 0) AS cv,
        coalesce({_card_string("training_window[1]")}, string_split({_card_string("model_version")}, '_')[-1], folder) AS end_text
    FROM candidates)
SELECT folder, (row_number() OVER (ORDER BY training_end, folder))::INT AS trend_no, training_end, auc,
    CASE WHEN oot IS NOT NULL THEN 'oot' WHEN val IS NOT NULL THEN 'val' WHEN test IS NOT NULL THEN 'test' ELSE 'cv' END
        AS auc_source,
    coalesce(training_end = (SELECT {_parse_tag_date(_card_string("training_window[1]"))} FROM deployed), false) AS is_deployed
FROM (SELECT *, coalesce(oot, val, test, cv) AS auc, {_parse_tag_date("end_text")} AS training_end FROM stated)
WHERE auc IS NOT NULL AND training_end IS NOT NULL
"""

CANDIDATE_TOP_FEATURES = f"""
{_CARDS}, entries AS (
    SELECT folder, entry ->> 'feature' AS feature, try_cast(entry ->> 'gain' AS DOUBLE) AS gain
    FROM (SELECT folder, unnest(json_extract(card, '$.monitoring.feature_importance_gain[*]')) AS entry
          FROM candidates))
SELECT *, count(DISTINCT folder) OVER (PARTITION BY feature) AS candidate_count FROM (
    SELECT folder, (row_number() OVER (PARTITION BY folder ORDER BY gain DESC, feature))::INT AS feature_rank,
        feature, gain
    FROM entries WHERE feature IS NOT NULL AND gain IS NOT NULL QUALIFY feature_rank <= 20)
"""

REGISTRY_UPSERT = f"""
{_CARDS}, entries AS (
    SELECT coalesce({_card_string("model_version")}, folder) AS model_version, {_parse_tag_date("folder")} AS snapshot_date,
        {render_each(f"{_card_double('results.oot.@')} AS oot_@", REGISTRY_METRICS)},
        coalesce({_card_string("training_window[*]")}, []) AS training_window, {_card_string("timestamp")} AS trained_at,
        if({_card_string("model_version")} = (SELECT {_card_string("model_version")} FROM deployed), 'Yes', 'No')
            AS currently_deployed
    FROM candidates QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY folder DESC) = 1)
FROM entries UNION ALL FROM model_registry WHERE model_version NOT IN (SELECT model_version FROM entries)
"""

_MONTHLY_PERFORMANCE = with_breach_flags(
    f"""
    SELECT snapshot_date AS prediction_snapshot, {add_months("snapshot_date", 4)} AS label_snapshot,
        {render_each('"@"', METRICS)}
    FROM (SELECT unnest(generate_series(DATE '2024-06-01', max(snapshot_date), INTERVAL 1 MONTH))::DATE AS snapshot_date
          FROM model_predictions)
    LEFT JOIN ({RANKING_METRICS}) USING (snapshot_date) LEFT JOIN ({THRESHOLD_METRICS}) USING (snapshot_date)
    """,
    "prediction_snapshot",
)

MONITORING_REPORT = f"""
SELECT p.*, d.max_psi, coalesce(d.drifted, []) AS drifted_variables
FROM ({_MONTHLY_PERFORMANCE}) p LEFT JOIN (
    SELECT curr_snapshot, max(psi) AS max_psi,
        list(variable ORDER BY variable) FILTER (psi_category = 'Significant') AS drifted
    FROM ({STABILITY_REPORT}) GROUP BY 1) d ON d.curr_snapshot = p.prediction_snapshot
"""

PROMOTION_DECISIONS = f"""
{_CARDS}, reports AS MATERIALIZED ({_MONTHLY_PERFORMANCE}),
rated AS (SELECT folder, {_parse_tag_date("folder")} AS trained_to, {_card_double("results.oot.auc")} AS auc FROM candidates),
runs AS (
    SELECT run_month,
        (SELECT max(prediction_snapshot) FROM reports WHERE {add_months("prediction_snapshot", 5)} <= run_month)
            AS report_month,
        (SELECT first(folder ORDER BY auc DESC, trained_to, folder) FROM rated
         WHERE auc IS NOT NULL AND {add_months("trained_to", 5)} <= run_month) AS best
    FROM (SELECT unnest(generate_series(DATE '2024-04-01', DATE '2025-08-01', INTERVAL 1 MONTH))::DATE AS run_month)),
actions AS (
    SELECT runs.*,
        CASE WHEN run_month < DATE '2024-06-01' THEN 'skip' WHEN best IS NULL THEN 'keep'
            WHEN run_month = DATE '2024-06-01' THEN 'deploy' WHEN breach_flag THEN 'promote' ELSE 'keep' END AS action
    FROM runs LEFT JOIN reports ON prediction_snapshot = report_month),
served AS (
    SELECT *, arg_max(best, run_month) FILTER (action IN ('deploy', 'promote')) OVER (ORDER BY run_month) AS folder
    FROM actions)
SELECT run_month, action, report_month, folder AS deployed_folder, auc AS oot_auc
FROM served LEFT JOIN rated USING (folder)
"""

PROMOTION_LOG = f"""
SELECT run_month, deployed_folder AS promoted_model, oot_auc,
    if(action = 'promote', report_month, NULL) AS triggered_by,
    if(action = 'promote', 'monitoring_breach', 'initial_deployment') AS reason
FROM ({PROMOTION_DECISIONS}) WHERE action IN ('deploy', 'promote')
"""

MODEL_CARD_BASELINES = f"""
SELECT folder, feature, unnest(range(1, 10))::INT AS decile, model_version, feature_rank,
    unnest(deciles) AS decile_value
FROM ({SAVED_BASELINES}) WHERE folder <> 'deployed_model'
"""

_SERVED_LOANS = f"""
FROM ({with_click_columns(GOLD_FEATURE_STORE)})
JOIN (SELECT run_month AS snapshot_date, deployed_folder AS folder FROM ({PROMOTION_DECISIONS})) USING (snapshot_date)
"""

PROMOTED_MODEL_SCORES = f"""
SELECT customer_id, loan_start_date, loan_start_date AS snapshot_date, folder AS deployed_folder,
    coalesce(try(card_json ->> 'model_version'), folder) AS model_version, prediction_score
FROM ({candidate_scores_sql(_SERVED_LOANS)}) JOIN model_cards USING (folder)
"""


def _with_late_rows(source_sql: str) -> str:
    return source_sql.replace("lms_loan_daily", "whole_ledger")


LATE_LEDGER_REFRESH = f"""
WITH whole_ledger AS MATERIALIZED (FROM lms_loan_daily UNION ALL SELECT * EXCLUDE (received_at) FROM lms_loan_late)
SELECT snapshot_date, ledger_rows, coalesce(feature_rows, 0) AS feature_rows, coalesce(label_rows, 0) AS label_rows,
    coalesce(default_rows, 0) AS default_rows, earlier.auc AS old_auc, later.auc AS new_auc,
    earlier.breach_flag AS old_breach_flag, later.breach_flag AS new_breach_flag
FROM (SELECT snapshot_date, count(*) AS ledger_rows FROM whole_ledger
      WHERE customer_id IS NOT NULL AND day(snapshot_date) = 1 GROUP BY 1)
LEFT JOIN (SELECT snapshot_date, count(*) AS feature_rows FROM ({_with_late_rows(GOLD_FEATURE_STORE)}) GROUP BY 1)
    USING (snapshot_date)
LEFT JOIN (SELECT snapshot_date, count(*) AS label_rows, sum(label)::BIGINT AS default_rows
           FROM ({_with_late_rows(GOLD_LABEL_STORE)}) GROUP BY 1) USING (snapshot_date)
LEFT JOIN ({_MONTHLY_PERFORMANCE}) earlier ON earlier.label_snapshot = snapshot_date
LEFT JOIN ({_with_late_rows(_MONTHLY_PERFORMANCE)}) later ON later.label_snapshot = snapshot_date
"""
