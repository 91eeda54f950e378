"""Pipeline configuration, with defaults that follow the lender's policy.

``load_settings`` merges a TOML file into the defaults, so the file only needs to contain overrides.
"""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any, Literal, get_args, get_origin

from riskmill.feeds import CLICK_MEASURES, CLICKSTREAM, FEEDS, FINANCIALS, Feed


@dataclass(frozen=True)
class FeatureSettings:
    """Feature store settings.

    ``population`` selects each month's "new" loans or all "active" loans; the latter reads only first-of-month click
    snapshots. Training and scoring always use new loans only, while drift is measured on the full stored population.
    """

    population: Literal["new", "active"] = "new"
    # Application columns used as features, in feature store column order.
    attributes: tuple[str, ...] = ("age", "age_valid", "occupation")
    financials: tuple[str, ...] = (
        "annual_income",
        "monthly_inhand_salary",
        "num_bank_accounts",
        "num_credit_card",
        "interest_rate",
        "num_of_loan",
        "type_of_loan_list",
        "delay_from_due_date",
        "num_of_delayed_payment",
        "changed_credit_limit",
        "num_credit_inquiries",
        "credit_mix",
        "outstanding_debt",
        "credit_utilization_ratio",
        "credit_history_age_months",
        "payment_of_min_amount",
        "amount_invested_monthly",
        "payment_behaviour",
        "monthly_balance",
    )
    click_measures: tuple[str, ...] = CLICK_MEASURES
    lookback_months: int = 3
    # Loan types that get an indicator column, followed by the sentinel value for having no loans.
    loan_types: tuple[str, ...] = (
        "Auto Loan",
        "Credit-Builder Loan",
        "Debt Consolidation Loan",
        "Home Equity Loan",
        "Mortgage Loan",
        "Not Specified",
        "Payday Loan",
        "Personal Loan",
        "Student Loan",
    )
    no_loan_type: str = "No_Loan"
    categorical: tuple[str, ...] = (
        "occupation",
        "credit_mix",
        "payment_of_min_amount",
        "payment_behaviour",
    )
    # Each category becomes a one-hot column. Exceeding this total fails the run instead of dropping categories.
    max_categories: int = 100_000


@dataclass(frozen=True)
class SplitMonths:
    """The length in months of each split, oldest split first. ``oot`` is the out-of-time split."""

    train: int
    val: int
    test: int
    oot: int

    def by_month(self) -> list[str]:
        """Return the split name for each month, in chronological order."""
        return [split for split in SPLITS for _ in range(getattr(self, split))]


SPLITS = tuple(split.name for split in fields(SplitMonths))


@dataclass(frozen=True)
class FillRules:
    """Rules for imputing nulls with either the column's training median or a constant."""

    medians: tuple[str, ...] = ("age", "num_bank_accounts")
    constants: Mapping[str, float | str] = field(
        default_factory=lambda: {
            "changed_credit_limit": 0,
            "monthly_balance": 0,
            "occupation": "Unknown",
            "credit_mix": "Unknown",
            "payment_behaviour": "Unknown",
        }
    )


@dataclass(frozen=True)
class HistorySettings:
    """Settings for the one-off build of model-ready splits. Loans up to ``warmup_end`` lack a full click history."""

    warmup_end: date = date(2023, 3, 1)
    splits: SplitMonths = SplitMonths(train=15, val=3, test=3, oot=1)
    fill: FillRules = field(default_factory=FillRules)


@dataclass(frozen=True)
class SearchSettings:
    """Random hyperparameter search settings. ``grid`` keys are fields of ``riskmill.models.boosting.TreeSettings``."""

    grid: Mapping[str, tuple[float, ...]] = field(
        default_factory=lambda: {
            "n_estimators": (25, 50),
            "max_depth": (2, 3),
            "learning_rate": (0.01, 0.1),
            "row_share": (0.6, 0.8),
            "column_share": (0.6, 0.8),
            "min_leaf": (1, 3, 5),
        }
    )
    trials: int = 10
    folds: int = 2
    seed: int = 42


@dataclass(frozen=True)
class TrainingSettings:
    """Monthly retraining settings.

    ``imputed`` columns come first in the feature vector; ``scale`` standardizes them. ``metrics`` are reported in model
    cards and shadow scoring. ``tasks`` sets the training parallelism and defaults to the session's. Importing a model
    with more than ``max_model_rows`` inputs or nodes fails the run instead of truncating the model.
    """

    splits: SplitMonths = SplitMonths(train=6, val=1, test=1, oot=1)
    imputed: tuple[str, ...] = (
        "age",
        "num_bank_accounts",
        "changed_credit_limit",
        "monthly_balance",
    )
    scale: bool = False
    search: SearchSettings = field(default_factory=SearchSettings)
    metrics: tuple[str, ...] = (
        "auc",
        "gini",
        "ks",
        "accuracy",
        "precision",
        "recall",
        "f1",
    )
    tasks: int | None = None
    max_model_rows: int = 1_000_000
    top_features: int = 20
    version_prefix: str = "credit_model_"


@dataclass(frozen=True)
class PerformanceFloors:
    """Minimum acceptable metric values. A metric strictly below its threshold is a breach."""

    auc: float = 0.70
    gini: float = 0.50
    ks: float = 0.40


@dataclass(frozen=True)
class DriftLimits:
    """Exclusive upper bounds for classifying a drift index as stable or moderate."""

    stable: float = 0.10
    moderate: float = 0.25


@dataclass(frozen=True)
class MonitoringSettings:
    """Monthly report settings: the features monitored for drift and the alert thresholds."""

    numeric: tuple[str, ...] = (
        "outstanding_debt",
        "interest_rate",
        "delay_from_due_date",
        "credit_utilization_ratio",
        "avg_fe_4_l3m",
        "avg_fe_5_l3m",
        "avg_fe_8_l3m",
        "avg_fe_10_l3m",
    )
    categorical: tuple[str, ...] = ("credit_mix", "payment_of_min_amount")
    floors: PerformanceFloors = PerformanceFloors()
    psi_limits: DriftLimits = DriftLimits()
    csi_limits: DriftLimits = DriftLimits()


@dataclass(frozen=True)
class Settings:
    """Top-level configuration.

    A loan is labelled ``horizon_months`` after its start. Nothing is scored before ``deployment_date``.
    With ``multi_line_csv``, a file with newlines in quoted fields is parsed by one task; other files stay splittable.
    Without it, every newline ends a row. ``branch_feeds`` lists the feeds that external branches also deliver.
    """

    feeds: Mapping[str, Feed] = field(default_factory=lambda: FEEDS)
    branch_feeds: tuple[str, ...] = (FINANCIALS, CLICKSTREAM)
    multi_line_csv: bool = True
    horizon_months: int = 4
    deployment_date: date = date(2024, 6, 1)
    features: FeatureSettings = FeatureSettings()
    history: HistorySettings = field(default_factory=HistorySettings)
    training: TrainingSettings = field(default_factory=TrainingSettings)
    monitoring: MonitoringSettings = MonitoringSettings()


DEFAULTS = Settings()


def load_settings(path: str | Path) -> Settings:
    """Load a TOML file and recursively merge it into the defaults. Unknown keys raise ``ValueError``."""
    return _apply_overrides(
        DEFAULTS, Settings, tomllib.loads(Path(path).read_text(encoding="utf-8"))
    )


def _apply_overrides(current: Any, declared_type: Any, overrides: Any) -> Any:
    """Return ``current`` merged with ``overrides``. ``current`` is of ``declared_type``, or None for a new entry."""
    if is_dataclass(declared_type):
        field_types = {entry.name: entry.type for entry in fields(declared_type)}
        if unknown_keys := sorted(set(overrides) - set(field_types)):
            raise ValueError(
                f"{declared_type.__name__} has no setting named {', '.join(unknown_keys)}."
            )
        changes = {
            name: _apply_overrides(
                getattr(current, name, None), field_types[name], value
            )
            for name, value in overrides.items()
        }
        return (
            declared_type(**changes) if current is None else replace(current, **changes)
        )
    if get_origin(declared_type) is Literal and overrides not in get_args(
        declared_type
    ):
        raise ValueError(
            f"{overrides!r} is not one of {', '.join(get_args(declared_type))}."
        )
    if isinstance(overrides, dict):
        entries = current or {}
        entry_type = get_args(declared_type)[1]
        return {
            **entries,
            **{
                key: _apply_overrides(entries.get(key), entry_type, value)
                for key, value in overrides.items()
            },
        }
    return tuple(overrides) if isinstance(overrides, list) else overrides
