"""Spark SQL definitions of the 13 views, in dependency order. The catalog can only persist views as SQL text.

`{0}` is the placeholder for the namespace, which contains the typed sources (`source_<name>`) and the skewed join
keys to salt (`hot_keys`). Tests check these views against the same definitions as the DataFrames in `views.py`.
"""

from claimladder.functions.keys import NULL_PLACEHOLDER
from claimladder.operators.joins import MAX_SALTS
from claimladder.sources.schemas import CALENDAR_FLAGS, STAGING_TABLE_NAMES

# Maps each source that joins to a parent table to its join key and the columns hashed to salt hot keys.
SALTED_JOIN_KEYS = {
    "raw_claims": ("policy_number", ["claim_id"]),
    "raw_payments": ("claim_id", ["payment_id"]),
    "raw_reserve_snapshot": ("claim_id", ["valuation_date", "case_reserve_amount"]),
}

_INFLATED_AMOUNT_SQL = "round(CAST(payment_amount AS DECIMAL(20, 2)) * CAST(macro_inflation_factor AS DECIMAL(12, 4)), 2)"


def _build_salted_join_sql(source: str, parent_table: str) -> str:
    """Build SQL that left-joins a staged source to its parent table, using the same salting as `lookup_join`."""
    join_key, salt_cols = SALTED_JOIN_KEYS[source]
    hot_keys_join = f"LEFT JOIN {{0}}.hot_keys AS hot ON source_name = '{source}' AND hot_key = {join_key}"
    return f"""(
            SELECT /*+ BROADCAST(hot) */ child.*,
                pmod(xxhash64({", ".join(salt_cols)}), IF({join_key} IS NULL, {MAX_SALTS}, nvl(n_salts, 1))) AS salt
            FROM {{0}}.{STAGING_TABLE_NAMES[source]} AS child {hot_keys_join}
        ) AS children LEFT JOIN (
            SELECT /*+ BROADCAST(hot) */ parent.*, explode(sequence(0L, nvl(n_salts, 1) - 1L)) AS salt
            FROM {{0}}.{parent_table} AS parent {hot_keys_join}
        ) AS parents USING ({join_key}, salt)"""


STAGING_SQL = {
    "stage_policies": f"""
        SELECT policy_number, policy_holder_id, inception_date, expiration_date, region, premium_amount,
            md5(nvl(policy_number, '{NULL_PLACEHOLDER}')) AS policy_key
        FROM {{0}}.source_raw_policy""",
    "stage_exposure": "SELECT * FROM {0}.source_raw_exposure",
    "stage_claims": f"SELECT *, md5(nvl(claim_id, '{NULL_PLACEHOLDER}')) AS claim_key FROM {{0}}.source_raw_claims",
    "stage_payments": "SELECT * FROM {0}.source_raw_payments",
    "stage_reserves": "SELECT * FROM {0}.source_raw_reserve_snapshot",
    "stage_transactions": "SELECT * FROM {0}.source_raw_transactions",
    "stage_calendar": f"""
        SELECT date_month, {", ".join(f"boolean({flag}) AS {flag}" for flag in CALENDAR_FLAGS)},
            inflation_factor AS macro_inflation_factor
        FROM {{0}}.source_raw_calendar""",
}

INTERMEDIATE_SQL = {
    "claim_base": f"""
        SELECT claim_id, claim_key, policy_number, accident_date, reported_date, year(accident_date) AS accident_year,
            trunc(accident_date, 'month') AS accident_month, loss_type, claimant_age, region,
            is_covid_wave AS covid_wave_flag, is_covid_lockdown AS covid_lockdown_flag,
            is_weather_event AS weather_event_flag, travel_boom AS travel_boom_flag
        FROM {_build_salted_join_sql("raw_claims", "stage_policies")}
        LEFT JOIN {{0}}.stage_calendar ON date_month = trunc(accident_date, 'month')""",
    "enrich_payments": f"""
        SELECT payment_id, claim_id, payment_date, trunc(payment_date, 'month') AS payment_month,
            year(payment_date) AS payment_year, payment_amount, macro_inflation_factor AS inflation_factor,
            double({_INFLATED_AMOUNT_SQL}) AS payment_amount_inflated, year(accident_date) AS accident_year
        FROM {_build_salted_join_sql("raw_payments", "stage_claims")}
        LEFT JOIN {{0}}.stage_calendar ON date_month = trunc(payment_date, 'month')""",
    "enrich_reserves": f"""
        SELECT claim_id, year(accident_date) AS accident_year, trunc(accident_date, 'month') AS accident_month,
            valuation_date, trunc(valuation_date, 'month') AS valuation_month,
            case_reserve_amount, expense_reserve_amount
        FROM {_build_salted_join_sql("raw_reserve_snapshot", "stage_claims")}""",
    "exposure_summary": """
        WITH yearly AS (
            SELECT policy_number, year(date_month) AS accident_year,
                sum(earned_exposure) AS exposure, sum(earned_premium) AS premium
            FROM {0}.stage_exposure GROUP BY ALL
        )
        SELECT accident_year, region, sum(exposure) AS earned_exposure, sum(premium) AS earned_premium
        FROM yearly LEFT JOIN {0}.stage_policies USING (policy_number)
        GROUP BY ALL""",
    "cumulative_paid": f"""
        WITH entries AS (
            SELECT claim_id, trunc(accident_date, 'month') AS opened, trunc(accident_date, 'month') AS since, 0 AS paid
            FROM {{0}}.stage_claims WHERE accident_date IS NOT NULL
            UNION ALL
            SELECT claim_id, NULL, date_month, {_INFLATED_AMOUNT_SQL}
            FROM {{0}}.stage_payments JOIN {{0}}.stage_calendar ON date_month = trunc(payment_date, 'month')
            WHERE claim_id IS NOT NULL AND payment_amount IS NOT NULL
        ), changes AS (
            SELECT claim_id, since, sum(paid) AS paid,
                max(max(opened)) OVER (PARTITION BY claim_id ORDER BY since) AS accident_month
            FROM entries GROUP BY claim_id, since
        ), runs AS (
            SELECT *, sum(paid) OVER history AS total, add_months(lead(since) OVER history, -1) AS ended
            FROM changes WHERE accident_month IS NOT NULL
            WINDOW history AS (PARTITION BY claim_id ORDER BY since)
        ), spans AS (
            SELECT *, int(months_between(nvl(ended, (SELECT max(date_month) FROM {{0}}.stage_calendar)), since)) AS span
            FROM runs
        )
        SELECT claim_id, year(accident_month) AS accident_year, accident_month, date_month AS valuation_month,
            double(IF(step = 0, paid, 0)) AS paid_in_month, double(total) AS paid_to_date
        FROM (SELECT *, explode(sequence(0, span)) AS step FROM spans WHERE span >= 0)
        JOIN {{0}}.stage_calendar ON date_month = add_months(since, step)""",
    "development_axes": """
        SELECT claim_id, accident_year, accident_month, valuation_month, year(valuation_month) AS valuation_year,
            bigint(months_between(valuation_month, accident_month)) AS development_month,
            valuation_year - accident_year + 1 AS development_year, development_month / 3 AS development_quarter,
            paid_in_month, paid_to_date
        FROM {0}.cumulative_paid""",
}
