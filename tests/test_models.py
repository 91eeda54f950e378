import json
import math
from dataclasses import replace

import numpy as np
import pytest
from riskmill.models.inputs import fit_inputs, build_input_vector
from riskmill.models.model import Model, TreeNode
from riskmill.settings import DEFAULTS, SearchSettings
from tests.support import create_df, values


def make_settings_with_search(**search_kwargs):
    return replace(
        DEFAULTS,
        training=replace(DEFAULTS.training, search=SearchSettings(**search_kwargs)),
    )


@pytest.fixture(scope="module")
def train(spark):
    """Return synthetic loans that default when debt exceeds 700, or when occupation is Cook and age is null."""
    return spark.range(600).selectExpr(
        "string(id) as customer_id",
        "date'2024-01-01' as loan_start_date",
        "float(pmod(hash(id, 1), 100)) as noise",
        "if(id % 7 = 0, null, int(id % 50)) as age",
        "array('Cook', 'Baker', null)[pmod(hash(id, 2), 3)] as occupation",
        "float(pmod(hash(id, 3), 1000)) as outstanding_debt",
        "int(outstanding_debt > 700 or (occupation <=> 'Cook' and age is null)) as label",
    )


def test_inputs_are_ordered_imputed_and_scaled(spark):
    schema = "plain int, sparse double, occupation string, age int, unfilled float, label int"
    train_df = create_df(
        spark,
        [(1, 2.0, "b", 20, None, 0), (3, float("nan"), None, 40, None, 1)],
        schema,
    )
    inputs = fit_inputs(
        train_df, replace(DEFAULTS, training=replace(DEFAULTS.training, scale=True))
    )
    assert [feature.name for feature in inputs] == [
        "age",
        "sparse",
        "unfilled",
        "occupation_b",
        "occupation_None",
        "plain",
    ]
    unseen_df = create_df(spark, [(None, 5.0, "new", 50, None, 0)], schema)
    assert unseen_df.select(build_input_vector(inputs, unseen_df)).first()[0] == [
        2,
        3,
        0,
        0,
        0,
        2,
    ]


def test_rejects_tree_with_missing_node(train):
    with pytest.raises(ValueError, match="no node 2"):
        Model("v", [], [TreeNode(0, 0, 1.0, 1, 2), TreeNode(0, 1, 0.5)]).add_score(
            train
        )
