import json
from dataclasses import replace

import pytest
from riskmill.models.inputs import ModelInput
from riskmill.models.model import Model, TreeNode
from riskmill.models.store import ModelStore
from riskmill.operators.cards import DEPLOYED_FOLDER
from riskmill.queries.data import LendingData
from riskmill.sources.tables import Table
from tests.support import day, values

REPORTS_SCHEMA = "prediction_snapshot date, breach_flag boolean"


@pytest.fixture
def models(spark, tmp_path):
    """Return a store of three constant-score candidate models with increasing out-of-time AUC."""
    store = ModelStore(spark, tmp_path / "store")
    for folder, auc in (
        ("2024-01-01", 0.70),
        ("2024-02-01", 0.75),
        ("2024-08-01", 0.80),
    ):
        model = Model(
            f"v{folder}", [ModelInput(0, "age", "plain")], [TreeNode(0, 0, 0.0)]
        )
        store.save(folder, model, {"results": {"oot": {"auc": auc}}})
    return store


def test_saving_model_overwrites_imported_store_entry(spark, awkward_dir):
    store = LendingData(spark, awkward_dir).models
    imported_model = store.load(DEPLOYED_FOLDER)
    folders = sorted(values(store.documents(), "folder"))
    store.save("2024-01-01", replace(imported_model, version="refitted"))
    assert (
        store.load("2024-01-01").nodes == imported_model.nodes
        and sorted(values(store.documents(), "folder")) == folders
    )
    assert values(store.cards().filter("folder = '2024-01-01'"), "model_version") == [
        "refitted"
    ]
