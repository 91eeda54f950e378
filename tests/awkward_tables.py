"""A small lending dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the names, SSNs and corrupted documents.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from riskmill.feeds import (
    ATTRIBUTES,
    CLICK_MEASURES,
    CLICKSTREAM,
    FEEDS,
    FINANCIALS,
    LEDGER,
)
from riskmill.months import month_range, add_months
from riskmill.operators.governance import REGISTRY_SCHEMA
from tests.support import create_arrow_table, day

NAN = float("nan")
BROKER = "BROKER"
SCHEMAS = {
    **{name: feed.schema for name, feed in FEEDS.items()},
    "lms_loan_late": f"{FEEDS[LEDGER].schema}, received_at timestamp_ntz",
    "model_predictions": "customer_id string, prediction_score float, model_version string, snapshot_date date",
    "feed_lines": "file_id bigint, file_name string, line_no bigint, line_text string",
    "model_cards": "folder string, card_json string",
    "model_registry": REGISTRY_SCHEMA,
    "model_inputs": "input_no bigint, source_column string, input_kind string, fill_value double, category string",
    "model_trees": (
        "node_id bigint, tree_no bigint, node_no bigint, left_no bigint, right_no bigint, input_no bigint,"
        " node_value double, null_goes_left boolean"
    ),
    "baseline_cards": "folder string, card_json string",
}
SCHEMAS["candidate_inputs"] = (
    f"folder string, {SCHEMAS['model_inputs']}, scale_mean double, scale_sd double"
)
SCHEMAS["candidate_trees"] = f"folder string, {SCHEMAS['model_trees']}"
MODEL_TABLES = (
    *("model_cards", "model_registry", "model_inputs", "model_trees"),
    *("baseline_cards", "candidate_inputs", "candidate_trees"),
)

NUMERIC_STRINGS = [
    *[
        "0",
        "3",
        "7",
        "11",
        "12",
        "28",
        "35",
        "120",
        "121",
        "2_3",
        "_5_",
        "__",
        "_",
        "",
        " 24 ",
        "-1",
        "-0.5",
        "-0.00",
    ],
    *[
        "31.7",
        "2.675",
        "0.125",
        "1.2e3",
        "1E-2",
        ".5",
        "5.",
        "+4",
        "1,200",
        "NaN",
        "Infinity",
        "1f",
    ],
    *["0x10", "n/a", "１２", None],
]
DOUBLE_VALUES = [
    0.0,
    -0.0,
    0.1,
    0.2,
    0.3,
    1.0,
    2.5,
    2.5,
    7.9,
    -3.2,
    33.33,
    1800.0,
    1e7,
    NAN,
    None,
]
COLUMN_VALUE_POOLS = {
    "customer_name": [
        'Ann "Q" Lee',
        "Ødegård, Zoë",
        " padded ",
        "a\\b\\",
        "two\nlines",
        "#first",
        '""',
        "",
        None,
    ],
    "ssn": [
        "900-12-3456",
        "900-12-3456\n",
        " 900-12-3456",
        "900123456",
        "９００-１２-３４５６",
        None,
    ],
    "occupation": [
        "Cook",
        "cook",
        "Cook ",
        "Day Cook",
        "Day-Cook",
        "a.b`c",
        "it's ${x}\\",
        "😀",
        "Ｚ",
        "_______",
        None,
    ],
    "type_of_loan": [
        *[
            "Auto Loan",
            "Auto Loan, Auto Loan, and Payday Loan",
            "Auto Loan and Payday Loan",
            "No_Loan",
            "auto loan",
        ],
        *["Credit-Builder Loan,,Boat Loan ,", "Grand Loan,and\tStudent Loan", "", None],
    ],
    "credit_history_age": [
        "10 Years and 9 Months",
        "6 Months and 2  Years",
        "7 Years",
        "9999999999 Years",
        "NA",
        None,
    ],
    "credit_mix": ["Fair", "Weak", "weak", "Strong", "Unknown", "_", None],
    "payment_of_min_amount": ["Yes", "No", "None", None],
    "payment_behaviour": ["Loose", "Tight", "!@9#%8", None],
    "delay_from_due_date": [-2, 0, 0, 1, 5, 10, 20, 21, 60, None],
}


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    customer_ids = [*[f"C{i}" for i in range(14)], "c1", "C1 ", "", None, *[BROKER] * 8]
    tables: dict[str, list] = {name: [] for name in SCHEMAS}
    for month in month_range(day("2023-01"), day("2025-02")):
        for _ in range(12):
            start_date = rng.choice(
                [month] * 8 + [month.replace(day=15), _get_month_end(month)]
            )
            _add_application(tables, rng, rng.choice(customer_ids), start_date)
    for month in month_range(day("2022-10"), day("2025-06")):
        for _ in range(0 if month == day("2022-12") else 24):
            snapshot_date = rng.choice(
                [month] * 9 + [month.replace(day=15), _get_month_end(month), None]
            )
            measures = [
                rng.choice([None, 0, 0, 1, 2, 3, -7, rng.randint(-50, 200)])
                for _ in CLICK_MEASURES
            ]
            measures[18] = None if month == day("2024-01") else measures[18]
            measures[19] = 0 if month < day("2024-04") else measures[19]
            tables[CLICKSTREAM] += [
                (rng.choice(customer_ids), snapshot_date, *measures)
            ] * rng.choice([1, 1, 1, 2])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"feed_lines": _build_feed_lines(), **_build_model_tables()}


def generate_incomplete_tables() -> dict[str, list]:
    """Generate tables with some all-null columns and no applications or scores in the training and baseline months."""
    tables = {
        name: create_arrow_table(rows, SCHEMAS[name]).to_pylist()
        for name, rows in generate_edge_case_tables(seed=2).items()
    }
    for name in (ATTRIBUTES, FINANCIALS, "model_predictions"):
        tables[name] = [
            row
            for row in tables[name]
            if (row["snapshot_date"] or date.max) >= day("2024-02")
        ]
    for name, null_columns in (
        (FINANCIALS, ["monthly_inhand_salary", "credit_mix"]),
        (CLICKSTREAM, ["fe_1", "fe_4"]),
    ):
        tables[name] = [row | dict.fromkeys(null_columns) for row in tables[name]]
    return tables


def _get_month_end(month: date) -> date:
    return add_months(month, 1) - timedelta(days=1)


def _add_months(start_date: date, months: int) -> date:
    month = add_months(start_date, months)
    return month.replace(day=min(start_date.day, _get_month_end(month).day))


def _add_application(
    tables: dict[str, list],
    rng: random.Random,
    customer_id: str | None,
    start_date: date,
) -> None:
    def randomly_nullify(value):
        return None if rng.random() < 0.04 else value

    for feed in (ATTRIBUTES, FINANCIALS):
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            row = {
                name: rng.choice(
                    COLUMN_VALUE_POOLS.get(name)
                    or (DOUBLE_VALUES if data_type == "double" else NUMERIC_STRINGS)
                )
                for name, data_type in FEEDS[feed].columns.items()
            }
            if feed == FINANCIALS and start_date == day("2024-09"):
                row["credit_mix"], row["monthly_inhand_salary"] = "_", 1800.0
            row |= {
                "customer_id": customer_id,
                "snapshot_date": randomly_nullify(start_date),
            }
            tables[feed] += [row] * rng.choice([1, 1, 2])

    overdue_start = rng.choice([1, 2, 4, 4, 4, 5, 6, 99, 99, 99])
    payment_holiday = rng.choice([2, 99, 99, 99, 99])
    overdue_end = overdue_start + rng.choice([1, 99, 99])
    for months_on_book in range(rng.choice([3, 6, 8, 8])):
        overdue_amount = (
            50.25
            if overdue_start <= months_on_book < overdue_end
            else rng.choice([0.0] * 20 + [-5.0, None])
        )
        installment = randomly_nullify(
            months_on_book - (months_on_book > payment_holiday)
        )
        row = (
            "L",
            customer_id,
            randomly_nullify(start_date),
            8,
            installment,
            900.1,
            100.0,
            90.0,
            overdue_amount,
            1e3,
        )
        row += (randomly_nullify(_add_months(start_date, months_on_book)),)
        tables[LEDGER] += [row] * rng.choice([0] + [1] * 12 + [2])
        if rng.random() < 0.15:
            restated_row = (*row[:8], rng.choice([0.0, 10.0, None]), *row[9:])
            tables["lms_loan_late"].append(
                (*restated_row, datetime(2025, 7, rng.randint(1, 28), 3, 4, 5))
            )

    for _ in range(rng.choice([0, 1, 1, 2, 3]) if customer_id is not None else 0):
        score = rng.choice(
            [
                0.5,
                0.25,
                0.0,
                1.0,
                NAN,
                None,
                *[rng.random() / 2 + (0.3 if overdue_start <= 4 else 0)] * 9,
            ]
        )
        tables["model_predictions"].append(
            (customer_id, score, rng.choice(["v1", "V1", "v2"]), start_date)
        )


def _build_feed_lines() -> list[tuple]:
    files = {
        (1, "features_financials.csv"): [
            'snapshot_date,"customer_id",type_of_loan,delay_from_due_date,monthly_inhand_salary,note,note',
            '2024-01-01,A,"Auto Loan, and ""Big"" Loan",3,1.5e2,x,y',
            '2024-02-30, A ,"",3.5,lots',
            '2024-03-01 10:20:30,,",",99999999999,-0.5,x,y,surplus',
            "",
            " ",
            "2024-03-01 soon,B,back\\slash,,",
            '2024-3-1,C,"""",-4,7,x,',
        ],
        (2, "features_financials.csv"): ["customer_id,Snapshot_Date", "A,2024-01-01"],
        (3, "feature_clickstream.csv"): [
            "fe_21,fe_1,snapshot_date,customer_id",
            "1,2.5,01/02/2024,A",
            "NaN,many,2023-12-31,A",
            "NaN,many,2023-12-31,A",
            "-3",
        ],
        (4, "feature_clickstream.csv"): ["customer_id,snapshot_date"],
        (5, "notes.csv"): ["snapshot_date,text", "2024-01-01,hello"],
        (6, "feature_clickstream.csv"): ["", "A,2024-01-01"],
    }
    headerless_rows = [(7, "feature_clickstream.csv", 1, "A,2024-01-01")]
    return headerless_rows + [
        (*file, line_no, text)
        for file, lines in files.items()
        for line_no, text in enumerate(lines)
    ]


def _build_model_card_json(
    training_end: str, oot_auc: float | None, **overrides
) -> str:
    gains = [
        {"feature": f"f{i % 23}_{i // 23}", "gain": float(i % 4)} for i in range(30)
    ]
    card = {
        "model_version": f"credit_model_{training_end}",
        "timestamp": "2025-01-01 03:00:00",
        "training_window": ["2023_05_01", training_end.replace("-", "_")],
        "hp_params": {
            "n_estimators": 25,
            "max_depth": 2,
            "learning_rate": 0.1,
            "other": [1],
        },
        "cv_auc": 0.7,
        "results": {
            "val": {"auc": 0},
            "test": {"auc": 0.71, "f1": 0},
            "oot": {"auc": oot_auc, "ks": 0.4},
        },
        "monitoring": {
            "feature_importance_gain": [
                *gains,
                {"feature": "no_gain"},
                {"gain": 9.0},
                None,
            ]
        },
    }
    return json.dumps(
        {key: value for key, value in (card | overrides).items() if value is not ...},
        indent=2,
    )


def _build_model_tables() -> dict[str, list]:
    partly_malformed_gains = [
        {"feature": "a", "gain": "?"},
        3,
        [],
        {"feature": "b", "gain": 1},
    ]
    cards = [
        ("deployed_model", _build_model_card_json("2024-01-01", 0.75)),
        (
            "2023-12-01",
            _build_model_card_json("2023-12-01", 0.75, results=None, cv_auc=0),
        ),
        ("2024-01-01", _build_model_card_json("2024-01-01", 0.75)),
        ("2024_01_01", _build_model_card_json("2024-01-01", 0.75, monitoring=...)),
        ("2024-02-01", _build_model_card_json("2024-02-01", 0.99)[:-2]),
        (
            "2024-02-15",
            _build_model_card_json(
                "2024-02-15", 0.76, model_version=..., training_window=["2023_06_01"]
            ),
        ),
        ("2024-03-01", _build_model_card_json("2024-03-01", 0.99) + "}"),
        (
            "2024-04-01",
            _build_model_card_json(
                "2024-04-01", None, training_window=["soon", "2024_02_30"]
            ),
        ),
        (
            "2024-05-01",
            _build_model_card_json(
                "2024-05-01",
                0.70,
                cv_auc="unknown",
                hp_params={"n_estimators": "many", "max_depth": 3},
            ),
        ),
        (
            "2024-06-01",
            _build_model_card_json(
                "2024-06-01", 0.70, hp_params="default", training_window=...
            ),
        ),
        (
            "2024-09-01",
            _build_model_card_json(
                "2024-09-01",
                0.80,
                monitoring={"feature_importance_gain": partly_malformed_gains},
            ),
        ),
        ("2024-10-01", ""),
        ("2024-11-01", f"[{_build_model_card_json('2024-11-01', 0.99)}]"),
        ("2024-12-01", "null"),
        ("sandbox", _build_model_card_json("draft", 0.98, training_window=[])),
    ]
    registry = [
        {"model_version": "gone", "oot_auc": 0.6, "currently_deployed": "Yes"},
        {
            "model_version": "credit_model_2023-12-01",
            "oot_auc": 0.5,
            "trained_at": "old",
            "currently_deployed": "Yes",
        },
    ]
    inputs = [
        (7, "outstanding_debt", "plain", None, None),
        (0, "age", "imputed", 33.0, None),
        (1, "gone", "imputed", 4.0, None),
        (2, "occupation", "indicator", None, "it's ${x}\\"),
        (3, "occupation", "indicator", None, None),
        (4, "gone", "indicator", None, None),
        (5, "gone", "indicator", None, "Owner"),
        (6, "AGE", "plain", None, None),
        (10, "avg_fe_1_l3m", "other", None, None),
        (11, "interest_rate", "imputed", None, None),
        (12, "fe_2_lm", "plain", None, None),
    ]
    splits = [
        (0, 24.0),
        (7, 7.0),
        (2, 0.5),
        (3, 0.5),
        (99, 1.0),
        (10, 1.0),
        (11, 12.0),
        (12, 1.0),
        (6, 0.5),
    ]
    nodes = [(len(splits) * 2, 0, -1, -1, 0, -0.3, False)]
    for tree_no in range(len(splits) * 2):
        (root_input, root_threshold), (child_input, child_threshold) = (
            splits[tree_no // 2],
            splits[tree_no // 2 - 1],
        )
        nodes.append((tree_no, 0, 1, 2, root_input, root_threshold, tree_no % 2 == 0))
        nodes.append((tree_no, 1, 3, 4, child_input, child_threshold, True))
        nodes += [
            (tree_no, leaf, -1, -1, 0, (leaf - 3) / (tree_no + 2) + 0.01, False)
            for leaf in (2, 3, 4)
        ]
    trees = [(node_id, *node) for node_id, node in enumerate(nodes)]
    scaler_params = {
        "2024-01-01": (None, None),
        "2024_01_01": (5.0, 0.0),
        "2024-02-15": (-3.0, 2.0),
    }
    scaler_params |= {
        "2024-09-01": (None, 0.5),
        "2023-07-01": (1.0, None),
        "sandbox": (None, None),
    }
    all_scaler_params = scaler_params | {"2024-05-01": (0.0, 1.0)}
    candidate_inputs = [
        (folder, *input_row, *params)
        for folder, params in all_scaler_params.items()
        for input_row in inputs
    ]
    candidate_trees = [
        (folder, *node) for folder in [*scaler_params, "2024-06-01"] for node in trees
    ]
    tables = (
        cards,
        registry,
        inputs,
        trees,
        _build_baseline_cards(),
        candidate_inputs,
        candidate_trees,
    )
    return dict(zip(MODEL_TABLES, tables))


def _build_baseline_cards() -> list[tuple]:
    deciles = {"quantiles": [-1, 0, 0, 0, 0.1, 3, 2.5, 1e3, 1e21]}
    stats = {
        name: deciles
        for name in (
            "age",
            "AGE",
            "a.b `é",
            "occupation",
            "fe_19_lm",
            "monthly_inhand_salary",
        )
    }
    stats |= {
        "short": {"quantiles": [1]},
        "text": {"quantiles": [*range(8), "9"]},
        "null": {"quantiles": [None] * 9},
    }
    stats |= {
        "number": 3,
        "none": None,
        "quoted": json.dumps(deciles),
        "unlisted": {**deciles, "note": {"a": 1}},
    }
    top_features = ["fe_19_lm", None, 3, "age", "a.b `é", "age"]
    monitoring = {"top_features_for_PSI": top_features, "baseline_feature_stats": stats}
    card_json = json.dumps({"model_version": "v", "monitoring": monitoring})
    return [
        ("deployed_model", card_json),
        ("2024-01-01", card_json),
        ("2024-02-01", card_json[:-1]),
        (
            "2024-03-01",
            json.dumps(
                {
                    "monitoring": {
                        "top_features_for_PSI": "age",
                        "baseline_feature_stats": stats,
                    }
                }
            ),
        ),
        (
            "2024-04-01",
            json.dumps({"monitoring": {"baseline_feature_stats": [deciles]}}),
        ),
        ("2024-05-01", ""),
    ]
