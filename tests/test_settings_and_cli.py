from pathlib import Path

import pytest

from riskmill.cli import main
from riskmill.feeds import FEEDS, FINANCIALS
from riskmill.operators.cleaning import NumberRule
from riskmill.queries.catalog import QUERIES
from riskmill.settings import DEFAULTS, load_settings
from tests.support import day, values

SHORT_CYCLE_TOML = """
horizon_months = 2
deployment_date = 2023-09-01
[training]
splits = { train = 2, val = 0, test = 0, oot = 1 }
search = { trials = 1, grid = { n_estimators = [2] } }
"""


def test_settings_file_overrides_only_specified_keys():
    settings = load_settings(Path(__file__).parent.parent / "conf" / "example.toml")
    rules = settings.feeds[FINANCIALS].cleaning
    assert rules.numbers == {
        **FEEDS[FINANCIALS].cleaning.numbers,
        "interest_rate": NumberRule(maximum=30),
    }
    assert rules.junk["payment_of_min_amount"] == ("Unstated",) and rules.junk[
        "credit_mix"
    ] == ("_",)
    assert settings.feeds["branch_visits"].cleaning.types == {"visits": "int"}
    assert settings.training.search.grid == {
        **DEFAULTS.training.search.grid,
        "max_depth": (2, 3, 4),
    }
    assert (settings.monitoring.floors.auc, settings.monitoring.floors.ks) == (
        0.72,
        0.40,
    )


@pytest.mark.parametrize(
    "line, culprit",
    [("training.scael = true", "scael"), ("features.population = 'all'", "all")],
)
def test_rejects_invalid_setting(tmp_path, line, culprit):
    (tmp_path / "settings.toml").write_text(line)
    with pytest.raises(ValueError, match=culprit):
        load_settings(tmp_path / "settings.toml")


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs" / "queries.md").read_text()
    assert [name for name in QUERIES if f"| `{name}` |" not in query_docs] == []


def test_query_command_prints_or_writes_results(spark, awkward_dir, tmp_path, capsys):
    command = ["query", "--name", "feed_date_ranges", "--tables", awkward_dir]
    main(command)
    main([*command, "--output", str(tmp_path / "ranges")])
    assert "gap_count" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "ranges")).count() == 5


@pytest.mark.parametrize(
    "options",
    ["--month 2024-06-15", "--through 2024-06", "--month 2024-06 --through 2024-05"],
)
def test_rejects_invalid_month_range(options):
    with pytest.raises(SystemExit):
        main(["gold", "--mart", "nowhere", *options.split()])
