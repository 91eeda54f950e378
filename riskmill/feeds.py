"""Schemas and cleaning rules for the lender's four monthly feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import functions as F

from riskmill.functions.dates import month_start
from riskmill.functions.numbers import to_flag
from riskmill.functions.sql import quoted
from riskmill.functions.text import extract_unit_count, split_prose_list
from riskmill.operators.cleaning import CleaningRules, DerivedColumn, NumberRule

ATTRIBUTES = "features_attributes"
FINANCIALS = "features_financials"
CLICKSTREAM = "feature_clickstream"
LEDGER = "lms_loan_daily"

LOAN_KEY = ["customer_id", "loan_start_date"]
SNAPSHOT_KEY = ["customer_id", "snapshot_date"]
CLICK_MEASURES = tuple(f"fe_{i}" for i in range(1, 21))


@dataclass(frozen=True)
class Feed:
    """The location, schema, key and cleaning rules of a source feed.

    ``file_name`` is a CSV file, or a directory of CSV files, under the raw directory. ``columns`` declares the schema
    for typed formats such as Parquet; columns known to contain dirty values are declared as strings. For CSV input,
    bronze stores every column as a string. ``key`` lists the columns expected to uniquely identify a row.
    """

    file_name: str
    columns: Mapping[str, str] = field(default_factory=dict)
    key: tuple[str, ...] = tuple(SNAPSHOT_KEY)
    cleaning: CleaningRules = field(default_factory=CleaningRules)

    @property
    def schema(self) -> str:
        """The declared columns as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )


ATTRIBUTES_FEED = Feed(
    file_name=f"{ATTRIBUTES}.csv",
    columns={
        "customer_id": "string",
        "customer_name": "string",
        "age": "string",
        "ssn": "string",
        "occupation": "string",
        "snapshot_date": "date",
    },
    cleaning=CleaningRules(
        # Valid age range, the feed's placeholder for an unknown occupation, and the expected SSN format.
        numbers={"age": NumberRule(minimum=0, maximum=120, read_as="double")},
        junk={"occupation": ("_______",)},
        formats={"ssn": r"\d{3}-\d{2}-\d{4}"},
        derived=(
            DerivedColumn("age_valid", ("age",), lambda age: to_flag(age.isNotNull())),
        ),
        types={"age": "int", "snapshot_date": "date"},
    ),
)

FINANCIALS_FEED = Feed(
    file_name=f"{FINANCIALS}.csv",
    columns={
        "customer_id": "string",
        "annual_income": "string",
        "monthly_inhand_salary": "double",
        "num_bank_accounts": "string",
        "num_credit_card": "string",
        "interest_rate": "string",
        "num_of_loan": "string",
        "type_of_loan": "string",
        "delay_from_due_date": "int",
        "num_of_delayed_payment": "string",
        "changed_credit_limit": "string",
        "num_credit_inquiries": "double",
        "credit_mix": "string",
        "outstanding_debt": "string",
        "credit_utilization_ratio": "double",
        "credit_history_age": "string",
        "payment_of_min_amount": "string",
        "total_emi_per_month": "double",
        "amount_invested_monthly": "string",
        "payment_behaviour": "string",
        "monthly_balance": "string",
        "snapshot_date": "date",
    },
    cleaning=CleaningRules(
        # Lender-defined bounds for the numeric columns, and the feed's placeholders for unknown values.
        numbers={
            "annual_income": NumberRule(decimals=2),
            "num_bank_accounts": NumberRule(minimum=0, maximum=11),
            "num_credit_card": NumberRule(maximum=11),
            "interest_rate": NumberRule(maximum=34),
            "num_of_delayed_payment": NumberRule(maximum=28),
            "changed_credit_limit": NumberRule(underscores="none", decimals=2),
            "outstanding_debt": NumberRule(),
            "amount_invested_monthly": NumberRule(underscores="outer"),
            "monthly_balance": NumberRule(underscores="none"),
        },
        junk={"credit_mix": ("_",), "payment_behaviour": ("!@9#%8",)},
        derived=(
            DerivedColumn(
                "credit_history_years",
                ("credit_history_age",),
                lambda age: extract_unit_count(age, "Years"),
            ),
            DerivedColumn(
                "credit_history_months",
                ("credit_history_age",),
                lambda age: extract_unit_count(age, "Months"),
            ),
            DerivedColumn(
                "credit_history_age_months",
                ("credit_history_years", "credit_history_months"),
                lambda years, months: years.cast("bigint") * 12 + months,
            ),
            DerivedColumn("type_of_loan_list", ("type_of_loan",), split_prose_list),
            DerivedColumn("num_of_loan", ("type_of_loan_list",), F.size),
        ),
        types={
            "annual_income": "float",
            "monthly_inhand_salary": "float",
            "num_bank_accounts": "int",
            "num_credit_card": "int",
            "interest_rate": "int",
            "num_of_loan": "int",
            "delay_from_due_date": "int",
            "num_of_delayed_payment": "int",
            "changed_credit_limit": "float",
            "num_credit_inquiries": "int",
            "outstanding_debt": "float",
            "credit_utilization_ratio": "float",
            "total_emi_per_month": "float",
            "amount_invested_monthly": "float",
            "monthly_balance": "float",
            "snapshot_date": "date",
            "credit_history_age_months": "int",
        },
    ),
)

CLICKSTREAM_FEED = Feed(
    file_name=f"{CLICKSTREAM}.csv",
    columns={
        "customer_id": "string",
        "snapshot_date": "date",
        **dict.fromkeys(CLICK_MEASURES, "int"),
    },
    cleaning=CleaningRules(
        types={"snapshot_date": "date", **dict.fromkeys(CLICK_MEASURES, "float")}
    ),
)

LEDGER_AMOUNTS = ("loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance")
LEDGER_FEED = Feed(
    file_name=f"{LEDGER}.csv",
    columns={
        "loan_id": "string",
        "customer_id": "string",
        "loan_start_date": "date",
        "tenure": "int",
        "installment_num": "int",
        **dict.fromkeys(LEDGER_AMOUNTS, "double"),
        "snapshot_date": "date",
    },
    key=(*LOAN_KEY, "snapshot_date"),
    cleaning=CleaningRules(
        derived=(
            DerivedColumn("mob", ("installment_num",), lambda installment: installment),
            DerivedColumn(
                "dpd_flag",
                ("overdue_amt",),
                lambda amount: to_flag(amount.try_cast("double") > 0),
            ),
            DerivedColumn(
                "loan_start_month",
                ("loan_start_date",),
                lambda col: month_start(col.try_cast("date")),
            ),
            DerivedColumn(
                "snapshot_month",
                ("snapshot_date",),
                lambda col: month_start(col.try_cast("date")),
            ),
        ),
        types={
            "loan_start_date": "date",
            "tenure": "int",
            "installment_num": "int",
            **dict.fromkeys(LEDGER_AMOUNTS, "float"),
            "snapshot_date": "date",
            "mob": "int",
        },
    ),
)

FEEDS: Mapping[str, Feed] = {
    ATTRIBUTES: ATTRIBUTES_FEED,
    FINANCIALS: FINANCIALS_FEED,
    CLICKSTREAM: CLICKSTREAM_FEED,
    LEDGER: LEDGER_FEED,
}
