"""Declared schemas for all sources, and the accepted values of their categorical columns."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

# The accepted category values. Event types are in lifecycle order, which breaks ties between events.
REGIONS = ("North", "South", "East", "West")
LOSS_TYPES = ("collision", "bodily", "glass", "theft")
EVENT_TYPES = ("received", "opened", "investigation", "approved", "closed", "reopened")
HANDLING_MODES = ("auto rule", "manual adjuster")

CALENDAR_FLAGS = (
    "is_covid_wave",
    "is_covid_lockdown",
    "is_weather_event",
    "travel_boom",
)


def _build_nullable_schema(**columns: DataType) -> StructType:
    """Build a schema with all columns nullable, so that rows with missing values reach the data quality checks."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "raw_policy": _build_nullable_schema(
        policy_number=TEXT,
        inception_date=DATE,
        policy_holder_id=LONG,
        premium_amount=DOUBLE,
        region=TEXT,
        expiration_date=DATE,
    ),
    "raw_exposure": _build_nullable_schema(
        policy_number=TEXT,
        inception_date=DATE,
        premium_amount=DOUBLE,
        expiration_date=DATE,
        date_month=DATE,
        earned_exposure=DOUBLE,
        earned_premium=DOUBLE,
    ),
    "raw_claims": _build_nullable_schema(
        claim_id=TEXT,
        policy_number=TEXT,
        accident_date=DATE,
        reported_date=DATE,
        loss_type=TEXT,
        claimant_age=INT,
    ),
    "raw_payments": _build_nullable_schema(
        payment_id=TEXT, claim_id=TEXT, payment_date=DATE, payment_amount=DOUBLE
    ),
    "raw_reserve_snapshot": _build_nullable_schema(
        claim_id=TEXT,
        valuation_date=DATE,
        case_reserve_amount=DOUBLE,
        expense_reserve_amount=DOUBLE,
    ),
    "raw_transactions": _build_nullable_schema(
        transaction_id=TEXT,
        claim_id=TEXT,
        event_type=TEXT,
        event_timestamp=TIME,
        handler_id=TEXT,
        auto_or_manual=TEXT,
        comment=TEXT,
    ),
    "raw_calendar": _build_nullable_schema(
        date_month=DATE,
        is_covid_wave=INT,
        is_covid_lockdown=INT,
        is_weather_event=INT,
        inflation_factor=DOUBLE,
        travel_boom=INT,
    ),
}

# The raw tables that belong to one book of business; the calendar is shared between books.
BOOK_TABLES = tuple(name for name in RAW_SCHEMAS if name != "raw_calendar")

# Maps each raw table to its staging view, which contains the same rows.
STAGING_TABLE_NAMES = {
    "raw_policy": "stage_policies",
    "raw_exposure": "stage_exposure",
    "raw_claims": "stage_claims",
    "raw_payments": "stage_payments",
    "raw_reserve_snapshot": "stage_reserves",
    "raw_transactions": "stage_transactions",
    "raw_calendar": "stage_calendar",
}

MARTS = (
    "paid_triangle",
    "incurred_triangle",
    "cumulative_ldf",
    "ultimate_loss",
    "loss_ratio_by_year",
    "exposure_alignment",
)


def _build_feed_schema(table: str) -> StructType:
    return StructType(
        _build_nullable_schema(delivery_id=LONG, batch_month=DATE).fields
        + RAW_SCHEMAS[table].fields
    )


SCHEMAS = {
    **RAW_SCHEMAS,
    "claim_feed": _build_feed_schema("raw_claims"),
    "payment_feed": _build_feed_schema("raw_payments"),
    "reserve_feed": _build_feed_schema("raw_reserve_snapshot"),
    "macro_periods": _build_nullable_schema(
        factor=TEXT, from_month=DATE, to_month=DATE, multiplier=DOUBLE
    ),
    "csv_lines": _build_nullable_schema(
        line_id=LONG, source_name=TEXT, file_name=TEXT, line_no=INT, line_text=TEXT
    ),
}
