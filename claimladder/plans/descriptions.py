"""Table and column descriptions published to the catalog."""

from typing import NamedTuple


class TableDescription(NamedTuple):
    """A table comment stating the grain, and the column descriptions in schema order."""

    comment: str
    columns: dict[str, str]


# Default column descriptions, which individual relations can override.
_COLUMN_DESCRIPTIONS = {
    "accident_date": "Day on which the loss happened.",
    "accident_month": "First day of the month of the claim's accident.",
    "accident_year": "Calendar year of the accident, to which all of a claim's cost is charged.",
    "auto_or_manual": "Whether a rule or an adjuster took the step.",
    "case_reserve_amount": "What is still expected to be paid for the loss itself. Adds up over claims, not over time.",
    "claim_id": "Id of the claim, exactly as it was booked.",
    "claim_key": "MD5 hash of the claim id, for tools that want a key of fixed length.",
    "claimant_age": "Age of the claimant in years, as stated.",
    "comment": "The handler's note in free text, which may span lines.",
    "covid_lockdown_flag": "Whether the accident month was in a lockdown; null outside the calendar.",
    "covid_wave_flag": "Whether the accident month was in a pandemic wave; null outside the calendar.",
    "cumulative_ldf": "Product of the development factors up to this age, to four places; 1 for an age without one.",
    "dev_month": "Months from the accident month to the valuation, from 0.",
    "dev_year": "Age in calendar years, with 1 for the accident year itself.",
    "dev_year_from": "Age in years at which the step begins.",
    "dev_year_to": "Age in years at which the step ends.",
    "development_month": "Months from the accident month to the valuation month, from 0.",
    "development_quarter": "The development month divided by three, with its fraction.",
    "development_year": "Age in calendar years, with 1 for the accident year itself.",
    "earned_exposure": "Years of cover provided.",
    "earned_premium": "Premium for the cover provided.",
    "event_timestamp": "When the step was taken, without a time zone.",
    "event_type": "The step, such as received, approved, closed or reopened.",
    "expense_reserve_amount": "What is still expected to be paid for handling the loss.",
    "expiration_date": "Day on which cover ends.",
    "handler_id": "Who took the step; AUTO for the system.",
    "inception_date": "Day on which cover begins.",
    "incurred_amount": "Payments so far plus the reserve: the cost as known at that year end.",
    "inflation_factor": "Price index of the payment's month; null outside the calendar.",
    "is_covid_lockdown": "Whether the month was in a lockdown.",
    "is_covid_wave": "Whether the month was in a pandemic wave.",
    "is_weather_event": "Whether the month had severe weather.",
    "latest_incurred": "Payments plus reserves at the end of the valuation year.",
    "ldf": "Mean, over accident years, of the ratio by which incurred losses grew in the step.",
    "loss_ratio": "Ultimate loss over earned premium, to four places; null without premium.",
    "loss_type": "Kind of damage: collision, bodily, glass or theft, unless misspelt.",
    "macro_inflation_factor": "Price index by which the month's payments are multiplied.",
    "n_claims": "Claims that have reached this age within the calendar, paid or not.",
    "paid_in_month": "Indexed payments dated in the valuation month; 0 without any.",
    "paid_to_date": "Indexed payments from the accident month through the valuation.",
    "payment_amount": "Amount paid, before indexing; negative for a reversal or recovery.",
    "payment_amount_inflated": "Amount times the price index, to the cent; null outside the calendar.",
    "payment_date": "Day on which the money moved.",
    "payment_id": "Id of the payment, exactly as it was booked.",
    "payment_month": "First day of the month of the payment.",
    "payment_year": "Calendar year of the payment.",
    "policy_holder_id": "The customer who holds the policy.",
    "policy_key": "MD5 hash of the policy number, for tools that want a key of fixed length.",
    "policy_number": "Number of the policy term, exactly as it was booked.",
    "premium_amount": "Premium for a whole year of cover.",
    "region": "The policy's region; null if it has none or the policy is unknown.",
    "reported_date": "Day on which the insurer heard of the loss.",
    "reserve_amount": "Case and expense reserves dated in that December, not indexed.",
    "transaction_id": "Id of the event; an event that was sent again keeps it.",
    "travel_boom": "Whether the month had unusually heavy travel.",
    "travel_boom_flag": "Whether the accident month had unusually heavy travel; null outside the calendar.",
    "ultimate_loss": "Incurred losses times the cumulative factor, to the cent.",
    "valuation_date": "Day on which the reserve was set.",
    "valuation_month": "First day of the month as of which the claim is measured.",
    "valuation_year": "Calendar year as of which the losses are measured.",
    "weather_event_flag": "Whether the accident month had severe weather; null outside the calendar.",
}


def _build_description(
    comment: str, columns: str, **overrides: str
) -> TableDescription:
    return TableDescription(
        comment,
        {
            name: overrides.get(name) or _COLUMN_DESCRIPTIONS[name]
            for name in columns.split()
        },
    )


DESCRIPTIONS = {
    "stage_policies": _build_description(
        "One policy term; a renewal is a term of its own.",
        "policy_number policy_holder_id inception_date expiration_date region premium_amount policy_key",
    ),
    "stage_exposure": _build_description(
        "One month of cover as it was booked for a policy, with the terms that held at the time.",
        "policy_number inception_date premium_amount expiration_date date_month earned_exposure earned_premium",
        date_month="Month in which the cover was earned, normally as its first day.",
    ),
    "stage_claims": _build_description(
        "One claim as it was last delivered.",
        "claim_id policy_number accident_date reported_date loss_type claimant_age claim_key",
    ),
    "stage_payments": _build_description(
        "One payment, reversal or recovery on a claim.",
        "payment_id claim_id payment_date payment_amount",
    ),
    "stage_reserves": _build_description(
        "One snapshot of what a claim was still expected to cost on a day.",
        "claim_id valuation_date case_reserve_amount expense_reserve_amount",
    ),
    "stage_transactions": _build_description(
        "One delivery of a step in the handling of a claim.",
        "transaction_id claim_id event_type event_timestamp handler_id auto_or_manual comment",
    ),
    "stage_calendar": _build_description(
        "One month at which claims are valued, with its prices and circumstances.",
        "date_month is_covid_wave is_covid_lockdown is_weather_event travel_boom macro_inflation_factor",
        date_month="First day of the month.",
    ),
    "claim_base": _build_description(
        "One claim with its accident period, its region and the circumstances of its accident month.",
        """claim_id claim_key policy_number accident_date reported_date accident_year accident_month loss_type
        claimant_age region covid_wave_flag covid_lockdown_flag weather_event_flag travel_boom_flag""",
    ),
    "enrich_payments": _build_description(
        "One payment indexed for inflation, with the accident year of its claim if that is known.",
        """payment_id claim_id payment_date payment_month payment_year payment_amount inflation_factor
        payment_amount_inflated accident_year""",
    ),
    "enrich_reserves": _build_description(
        "One reserve snapshot with its month, and the accident period of its claim if that is known.",
        """claim_id accident_year accident_month valuation_date valuation_month case_reserve_amount
        expense_reserve_amount""",
    ),
    "exposure_summary": _build_description(
        "All cover that one region earned in one year.",
        "accident_year region earned_exposure earned_premium",
        accident_year="Year in which the cover was earned, and so the year of the accidents that it answers for.",
    ),
    "cumulative_paid": _build_description(
        "One claim in one calendar month from its accident on, with what has been paid on it.",
        "claim_id accident_year accident_month valuation_month paid_in_month paid_to_date",
    ),
    "development_axes": _build_description(
        "One claim in one calendar month, with its age in months, quarters and years.",
        """claim_id accident_year accident_month valuation_month valuation_year development_month development_year
        development_quarter paid_in_month paid_to_date""",
    ),
    "paid_triangle": _build_description(
        "The claims of one accident year at one age in months, with their payments so far.",
        "accident_year dev_month paid_to_date n_claims",
    ),
    "incurred_triangle": _build_description(
        "The claims of one accident year at one year end, with their payments and reserves.",
        "accident_year valuation_year dev_year paid_to_date reserve_amount incurred_amount",
    ),
    "cumulative_ldf": _build_description(
        "One step from an age in years to the next, with how incurred losses grow in it.",
        "dev_year_from dev_year_to ldf cumulative_ldf",
        cumulative_ldf="Product of the factors from the first step through this one, not of those still to come.",
    ),
    "ultimate_loss": _build_description(
        "One accident year at the latest year end, with its projected cost.",
        "accident_year valuation_year dev_year latest_incurred cumulative_ldf ultimate_loss",
    ),
    "loss_ratio_by_year": _build_description(
        "One accident year at one year end, projected with today's factors and set against its premium.",
        "accident_year valuation_year latest_incurred cumulative_ldf ultimate_loss earned_premium loss_ratio",
    ),
    "exposure_alignment": _build_description(
        "One region's cover in one year, beside the projected cost of that year in all regions.",
        "accident_year region earned_exposure earned_premium ultimate_loss loss_ratio",
        ultimate_loss="Projected cost of the whole accident year. It repeats in each region, so do not sum it.",
        loss_ratio="The whole year's ultimate loss over this region's premium; null without premium.",
    ),
}
