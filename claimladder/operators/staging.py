"""Staging layer: cast each source to its declared schema. Rows are not filtered, corrected or deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimladder.functions.keys import surrogate_key
from claimladder.sources.readers import conform_to_schema
from claimladder.sources.schemas import CALENDAR_FLAGS, RAW_SCHEMAS


def _conform_to_raw_schema(df: DataFrame, source: str) -> DataFrame:
    return conform_to_schema(df, RAW_SCHEMAS[source], source)


def stage_policies(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_policy").select(
        "policy_number",
        "policy_holder_id",
        "inception_date",
        "expiration_date",
        "region",
        "premium_amount",
        surrogate_key("policy_number").alias("policy_key"),
    )


def stage_claims(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_claims").withColumn(
        "claim_key", surrogate_key("claim_id")
    )


def stage_payments(df: DataFrame) -> DataFrame:
    """Stage payments, keeping negative amounts because they represent reversals and recoveries."""
    return _conform_to_raw_schema(df, "raw_payments")


def stage_reserves(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_reserve_snapshot")


def stage_exposure(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_exposure")


def stage_transactions(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_transactions")


def stage_calendar(df: DataFrame) -> DataFrame:
    return _conform_to_raw_schema(df, "raw_calendar").select(
        "date_month",
        *(F.col(flag).cast("boolean") for flag in CALENDAR_FLAGS),
        F.col("inflation_factor").alias("macro_inflation_factor"),
    )
