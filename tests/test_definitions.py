"""Tests that every exact result matches its reference SQL definition in columns, types and rows."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from claimladder.cli import get_entry_points
from tests.comparing import assert_matches_definition
from tests.definitions import has_definition

EXACT_ENTRY_POINTS = {
    name: function
    for name, function in get_entry_points().items()
    if has_definition(name)
}

# These jobs write nothing until the first batch arrives, or count the rows they wrote.
EMPTY_INPUT_CASES = [
    "load_csv_sources",
    "export_sources_csv",
    "chain_ladder_ultimate",
    "source_checks",
    "incremental_payments_lookback",
    "month_end_close",
    "incremental_paid_triangle",
    "record_history",
    "ultimate_movement",
    "stream_claim_status",
    "stream_payment_checks",
    "renewal_chains",
    "violation_history",
    "repeated_deliveries",
    "orphan_candidates",
    "orphan_repair_effect",
    "reload_exported_csv",
    "analyze_sources",
]


def _compare_concurrently(
    request, test_name: str, session, book_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit all selected cases of a test to a thread pool, since one small query leaves most cores idle."""

    def compare(name: str) -> None:
        assert_matches_definition(
            EXACT_ENTRY_POINTS[name](session, book_dir), name, book_dir
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.originalname == test_name
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def on_sample(request, spark, sample):
    yield from _compare_concurrently(request, "test_sample_book", spark, sample)


@pytest.fixture(scope="module")
def on_awkward(request, large_spark, awkward):
    large_spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    yield from _compare_concurrently(
        request, "test_awkward_book_without_broadcasts", large_spark, awkward
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty):
    yield from _compare_concurrently(request, "test_empty_book", spark, empty)


@pytest.mark.parametrize("name", EXACT_ENTRY_POINTS)
def test_sample_book(on_sample, name):
    on_sample[name].result()


@pytest.mark.parametrize("name", EXACT_ENTRY_POINTS)
def test_awkward_book_without_broadcasts(on_awkward, name):
    on_awkward[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_CASES)
def test_empty_book(on_empty, name):
    on_empty[name].result()
