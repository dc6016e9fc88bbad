"""Load, build and test as one job that can be stopped and resumed between stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimladder.book import Book
from claimladder.jobs import catalog, ingest, quality
from claimladder.jobs.marts import MartBuilder, publish_views
from claimladder.operators.calendar import UnsoundCalendar
from claimladder.operators.rules import row_conditions
from claimladder.operators.screening import flag_ambiguous_ids
from claimladder.sources.schemas import MARTS, RAW_SCHEMAS
from claimladder.sources.warehouse import Draft, Version, Warehouse

STAGES = ("load", "build", "test")
FINISHED_STAGE_MARK = "refresh_finished_stage"

# Parent tables and their primary keys, which must be unique and non-null because other tables join on them.
_PARENT_KEYS = {"raw_policy": "policy_number", "raw_claims": "claim_id"}


def _get_loaded_tables(version: Version) -> dict[str, str]:
    tables = {
        name: f"{name}_identified" if name in _PARENT_KEYS else name
        for name in RAW_SCHEMAS
    }
    if "raw_calendar" not in version.tables:
        del tables["raw_calendar"]
    return tables


def _read_loaded_book(book: Book, version: Version) -> Book:
    return book.with_sources(
        {
            name: version.read(table)
            for name, table in _get_loaded_tables(version).items()
        }
    )


def _build_marts(book: Book, draft: Draft) -> None:
    for name, key_column in _PARENT_KEYS.items():
        df = draft.read(name)
        valid_table = f"{name}_identified"
        quarantine_table = f"{name}_set_aside"
        draft.route(
            flag_ambiguous_ids(df, key_column),
            F.when(F.isnull("reason"), valid_table).otherwise(quarantine_table),
            {valid_table: df.columns, quarantine_table: [*df.columns, "reason"]},
            watched=row_conditions(name),
        )
    MartBuilder(_read_loaded_book(book, draft), draft, is_watched=True).store_all()


def _run_quality_checks(book: Book, draft: Draft) -> None:
    marts = {name: draft.read(name) for name in MARTS}
    observed = quality.build_metrics_lookup(draft, _get_loaded_tables(draft))
    quality.store_report(
        draft,
        quality.check_book(
            draft.spark, _read_loaded_book(book, draft), lambda: marts, observed
        ),
    )


def _abort_with_report(book: Book, warehouse: Warehouse) -> None:
    """Record why the build failed and mark the refresh as finished, so the next run loads the corrected files."""
    with warehouse.draft() as draft:
        loaded_book = book.with_sources(
            {name: draft.read(name) for name in RAW_SCHEMAS if name in draft.tables}
        )
        quality.store_report(draft, quality.check_inputs(draft.spark, loaded_book))
        draft.marks[FINISHED_STAGE_MARK] = STAGES[-1]


def run_stage(
    stage: str,
    book: Book,
    warehouse: Warehouse,
    extracts: str | None = None,
    dialect: str | None = None,
) -> None:
    """Run one stage, committing its tables and its completion marker atomically."""
    with warehouse.draft() as draft:
        if stage == "load":
            ingest.load_extracts(book, draft, extracts, dialect, is_watched=True)
        elif stage == "build":
            _build_marts(book, draft)
        elif stage == "test":
            _run_quality_checks(book, draft)
        else:
            raise ValueError(f"The stages are {', '.join(STAGES)}, not {stage}.")
        draft.marks[FINISHED_STAGE_MARK] = stage


def get_pending_stages(version: Version) -> tuple[str, ...]:
    """Return the remaining stages of an interrupted refresh, or all stages if the last refresh completed."""
    finished_stage = version.marks.get(FINISHED_STAGE_MARK, STAGES[-1])
    return STAGES[STAGES.index(finished_stage) + 1 :] or STAGES


def full_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    stage: str | None = None,
    extracts: str | None = None,
    dialect: str | None = None,
    namespace: str | None = None,
) -> DataFrame | None:
    """Load the CSV extracts, build the marts and store a quality report, or run a single `stage`.

    Policies and claims with a null or duplicate id are quarantined before the build. Failed checks are recorded and do
    not roll back the marts. An invalid calendar is also recorded, and the error is re-raised. With a `namespace`, views
    and marts are registered persistently in the catalog. Returns the stored loss ratios, or None if not yet built.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "full_refresh")
    try:
        for stage_name in [stage] if stage else get_pending_stages(warehouse.version()):
            run_stage(stage_name, book, warehouse, extracts, dialect)
    except UnsoundCalendar:
        _abort_with_report(book, warehouse)
        raise
    version = warehouse.version()
    if stage != "load":
        publish_views(_read_loaded_book(book, version))
        catalog.publish(warehouse, namespace, source, _get_loaded_tables(version))
    return (
        version.read("loss_ratio_by_year")
        if "loss_ratio_by_year" in version.tables
        else None
    )
