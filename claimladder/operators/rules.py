"""Validation rules for raw rows and data quality checks for every relation.

Key, referential integrity and grain violations are errors. Negative premiums and payments are only warnings,
because they can be refunds.
"""

from typing import NamedTuple

from claimladder.operators.grading import (
    ERROR,
    WARN,
    Check,
    RowCheck,
    accepted_values,
    grain,
    non_negative,
    not_null,
    relationship,
    unique,
)
from claimladder.sources.schemas import (
    CALENDAR_FLAGS,
    EVENT_TYPES,
    HANDLING_MODES,
    LOSS_TYPES,
    RAW_SCHEMAS,
    REGIONS,
    STAGING_TABLE_NAMES,
)


class DateOrder(NamedTuple):
    earlier: str
    later: str
    allow_equal: bool

    @property
    def condition(self) -> str:
        return f"{self.earlier} {'<=' if self.allow_equal else '<'} {self.later}"


ACCEPTED_VALUES = {
    "raw_policy": {"region": REGIONS},
    "raw_claims": {"loss_type": LOSS_TYPES},
    "raw_transactions": {"event_type": EVENT_TYPES, "auto_or_manual": HANDLING_MODES},
}

DATE_ORDERS = {
    "raw_policy": DateOrder("inception_date", "expiration_date", allow_equal=False),
    "raw_claims": DateOrder("accident_date", "reported_date", allow_equal=True),
}

# Amount columns that should be non-negative, mapped to the severity of a violation.
SIGNED_AMOUNTS = {
    "raw_policy": {"premium_amount": WARN},
    "raw_exposure": {"earned_exposure": WARN},
    "raw_payments": {"payment_amount": WARN},
    "raw_reserve_snapshot": {
        "case_reserve_amount": ERROR,
        "expense_reserve_amount": ERROR,
    },
}

# Row-level plausibility checks. Failing rows should be reviewed but are not rejected.
PLAUSIBILITY = {
    "raw_policy": {
        "expires_after_inception": DATE_ORDERS["raw_policy"].condition,
        "has_a_premium": "premium_amount != 0",
    },
    "raw_exposure": {
        "booked_on_the_first": "day(date_month) = 1",
        "booked_within_the_term": "date_month BETWEEN trunc(inception_date, 'month') AND last_day(expiration_date)",
    },
    "raw_claims": {"plausible_age": "claimant_age BETWEEN 16 AND 100"},
    "raw_payments": {"moves_money": "payment_amount != 0"},
    "raw_reserve_snapshot": {
        "no_expenses_without_a_case": "case_reserve_amount != 0 OR expense_reserve_amount = 0"
    },
}

# Maps each child table to its foreign key column and parent table.
PARENTS = {
    "raw_exposure": ("policy_number", "raw_policy"),
    "raw_claims": ("policy_number", "raw_policy"),
    "raw_payments": ("claim_id", "raw_claims"),
    "raw_reserve_snapshot": ("claim_id", "raw_claims"),
}


def required_columns(source: str) -> list[str]:
    return [name for name in RAW_SCHEMAS[source].names if name != "comment"]


def _content_checks(source: str) -> list[Check]:
    checks = [
        accepted_values(column, values)
        for column, values in ACCEPTED_VALUES[source].items()
    ]
    date_order = DATE_ORDERS.get(source)
    return (
        [*checks, RowCheck("date_order", date_order.later, date_order.condition)]
        if date_order
        else checks
    )


def _claim_month_checks(is_series: bool) -> list[Check]:
    key_cols = ("claim_id", "valuation_month")
    return [
        *not_null(*key_cols),
        grain(*key_cols, is_series=is_series),
        relationship("claim_id", "claim_base"),
    ]


SOURCE_CHECKS = {
    "raw_policy": [*not_null("policy_number"), unique("policy_number")],
    "raw_exposure": not_null("policy_number", "date_month"),
    "raw_claims": [
        *not_null("claim_id", "policy_number"),
        unique("claim_id"),
        relationship(*PARENTS["raw_claims"]),
    ],
    "raw_payments": [
        *not_null("payment_id", "claim_id"),
        unique("payment_id"),
        relationship(*PARENTS["raw_payments"]),
    ],
    "raw_reserve_snapshot": not_null("claim_id", "valuation_date"),
    "raw_transactions": [
        *not_null("transaction_id", "claim_id"),
        unique("transaction_id"),
    ],
    "raw_calendar": [*not_null("date_month"), unique("date_month")],
}

STAGING_CHECKS = {
    "stage_policies": [
        *not_null(*required_columns("raw_policy"), "policy_key"),
        unique("policy_number"),
        unique("policy_key"),
        *_content_checks("raw_policy"),
        *non_negative("premium_amount", severity=WARN),
    ],
    "stage_exposure": [
        *not_null(*required_columns("raw_exposure")),
        grain("policy_number", "date_month"),
        *non_negative("earned_exposure", severity=WARN),
    ],
    "stage_claims": [
        *not_null(*required_columns("raw_claims"), "claim_key"),
        unique("claim_id"),
        unique("claim_key"),
        *_content_checks("raw_claims"),
    ],
    "stage_payments": [
        *not_null(*required_columns("raw_payments")),
        unique("payment_id"),
    ],
    "stage_reserves": [
        *not_null(*required_columns("raw_reserve_snapshot")),
        grain("claim_id", "valuation_date"),
        *non_negative("case_reserve_amount", severity=WARN),
    ],
    "stage_transactions": [
        *not_null(*required_columns("raw_transactions")),
        unique("transaction_id"),
        *_content_checks("raw_transactions"),
    ],
    "stage_calendar": [
        *not_null("date_month", *CALENDAR_FLAGS, "macro_inflation_factor"),
        unique("date_month"),
        *(accepted_values(flag, (True, False)) for flag in CALENDAR_FLAGS),
    ],
}

INTERMEDIATE_CHECKS = {
    "claim_base": [
        *not_null("claim_id", "policy_number", "accident_date", "reported_date"),
        unique("claim_id"),
        accepted_values("region", REGIONS),
        *_content_checks("raw_claims"),
    ],
    "enrich_payments": [
        *not_null(*required_columns("raw_payments")),
        unique("payment_id"),
        relationship("claim_id", "claim_base"),
        *non_negative("payment_amount", "payment_amount_inflated", severity=WARN),
    ],
    "enrich_reserves": [
        *_claim_month_checks(is_series=False),
        *non_negative("case_reserve_amount", "expense_reserve_amount"),
    ],
    "exposure_summary": [
        *not_null("accident_year", "region"),
        grain("accident_year", "region"),
        accepted_values("region", REGIONS),
        *non_negative("earned_exposure", "earned_premium"),
    ],
    "cumulative_paid": [
        *_claim_month_checks(is_series=True),
        *non_negative("paid_in_month", "paid_to_date", severity=WARN),
    ],
    "development_axes": [
        *_claim_month_checks(is_series=True),
        *non_negative("development_month", "development_quarter"),
    ],
}

MART_CHECKS = {
    "paid_triangle": [
        grain("accident_year", "dev_month"),
        *not_null("accident_year"),
        *non_negative("dev_month"),
        *non_negative("paid_to_date", severity=WARN),
    ],
    "incurred_triangle": [
        grain("accident_year", "dev_year"),
        *not_null("accident_year", "dev_year"),
        *non_negative("incurred_amount", "reserve_amount"),
    ],
    "cumulative_ldf": [
        grain("dev_year_from", "dev_year_to"),
        *not_null("dev_year_from"),
        *non_negative("ldf", "cumulative_ldf"),
    ],
    "ultimate_loss": [
        unique("accident_year"),
        *not_null("accident_year"),
        *non_negative("ultimate_loss"),
    ],
    "loss_ratio_by_year": [
        grain("accident_year", "valuation_year"),
        *not_null("accident_year", "valuation_year"),
        *non_negative("loss_ratio"),
    ],
    "exposure_alignment": [
        grain("accident_year", "region"),
        *not_null("accident_year", "region"),
        *non_negative("loss_ratio"),
    ],
}

SUITE = {
    "source": SOURCE_CHECKS,
    "staging": STAGING_CHECKS,
    "intermediate": INTERMEDIATE_CHECKS,
    "mart": MART_CHECKS,
}


def row_conditions(relation: str) -> list[str]:
    """Return the distinct row check conditions to monitor while writing a mart or raw table.

    For a raw table, this includes the staging checks on its columns.
    """
    if relation in MART_CHECKS:
        checks = MART_CHECKS[relation]
    else:
        candidate_checks = (
            SOURCE_CHECKS[relation] + STAGING_CHECKS[STAGING_TABLE_NAMES[relation]]
        )
        checks = [
            check
            for check in candidate_checks
            if check.column in RAW_SCHEMAS[relation].names
        ]
    return list(
        dict.fromkeys(
            check.condition for check in checks if isinstance(check, RowCheck)
        )
    )
