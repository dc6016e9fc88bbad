"""Build the views and the stored marts, from triangles to loss ratios."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimladder.book import Book
from claimladder.jobs import catalog
from claimladder.operators import chain_ladder, exposure, ratios, triangles
from claimladder.operators.joins import union_by_name
from claimladder.operators.rules import row_conditions
from claimladder.plans.reserving import build_incurred_triangle, paid_entries
from claimladder.plans.views import (
    countable_relations,
    build_intermediate_relations,
    staging_relations,
)
from claimladder.session import run_concurrently
from claimladder.sources.readers import publish_view
from claimladder.sources.schemas import MARTS
from claimladder.sources.scratch import checkpointed
from claimladder.sources.warehouse import Draft, Warehouse

# The column summed to compute each mart's control total.
CONTROL_COLUMNS = {
    "paid_triangle": "paid_to_date",
    "incurred_triangle": "incurred_amount",
    "cumulative_ldf": "cumulative_ldf",
    "ultimate_loss": "ultimate_loss",
    "loss_ratio_by_year": "loss_ratio",
    "exposure_alignment": "earned_premium",
}


class MartBuilder:
    """Writes a book's marts to a draft. Each mart is built once, from its stored upstream marts.

    If `is_watched`, row-level check failures are counted in the same pass that writes a mart.
    """

    def __init__(
        self, book: Book, draft: Draft, prefix: str = "", is_watched: bool = False
    ):
        self.book = book
        self.draft = draft
        self.prefix = prefix
        self.is_watched = is_watched
        self._stored: dict[str, DataFrame] = {}
        self._summary: DataFrame | None = None
        self._premium: DataFrame | None = None

    def store(self, name: str) -> DataFrame:
        """Write a mart sorted by its grain (the first two columns), and return the stored table."""
        if name not in self._stored:
            mart_df = self._rows_of(name)
            row_checks = row_conditions(name) if self.is_watched else ()
            sorted_df = mart_df.orderBy(*mart_df.columns[:2])
            self._stored[name] = self.draft.replace(
                self.prefix + name, sorted_df, watched=row_checks
            )
        return self._stored[name]

    def store_all(self) -> dict[str, DataFrame]:
        """Write all six marts, scanning the large tables concurrently."""
        spark = self.draft.spark
        loss_tasks = [
            partial(self.store, name) for name in ("paid_triangle", "ultimate_loss")
        ]
        run_concurrently(
            spark, [*loss_tasks, self._exposure_summary, self._yearly_premium]
        )
        run_concurrently(
            spark,
            [
                partial(self.store, name)
                for name in ("loss_ratio_by_year", "exposure_alignment")
            ],
        )
        return {name: self.store(name) for name in MARTS}

    def _triangle(self) -> DataFrame:
        return chain_ladder.repartition_by_segment(self.store("incurred_triangle"))

    def _exposure_summary(self) -> DataFrame:
        if self._summary is None:
            self._summary = checkpointed(
                exposure.exposure_summary(self.book.exposure, self.book.policies)
            )
        return self._summary

    def _yearly_premium(self) -> DataFrame:
        if self._premium is None:
            self._premium = checkpointed(exposure.premium_by_year(self.book.exposure))
        return self._premium

    def _beside(self, mart: str, other: Callable[[], DataFrame]) -> list[DataFrame]:
        return run_concurrently(self.draft.spark, [partial(self.store, mart), other])

    def _rows_of(self, name: str) -> DataFrame:
        match name:
            case "paid_triangle":
                return triangles.paid_triangle(
                    paid_entries(self.book), self.book.calendar
                )
            case "incurred_triangle":
                return build_incurred_triangle(self.book)
            case "cumulative_ldf":
                return chain_ladder.running_factors(self._triangle())
            case "ultimate_loss":
                return chain_ladder.ultimate_loss(
                    self._triangle(), self.store("cumulative_ldf")
                )
            case "chain_ladder_ultimate":
                return chain_ladder.ultimate_loss(
                    self._triangle(), chain_ladder.mean_factors(self._triangle())
                )
            case "loss_ratio_by_year":
                factors, premium = self._beside("cumulative_ldf", self._yearly_premium)
                return ratios.loss_ratio_by_year(
                    chain_ladder.ultimate_by_valuation(self._triangle(), factors),
                    premium,
                )
            case "exposure_alignment":
                ultimates, summary = self._beside(
                    "ultimate_loss", self._exposure_summary
                )
                return ratios.exposure_alignment(summary, ultimates)
        raise LookupError(f"There is no mart named {name}")


def publish_views(book: Book) -> None:
    """Register the 13 staging and intermediate views in the current session."""
    for name, df in (
        staging_relations(book) | build_intermediate_relations(book)
    ).items():
        publish_view(df, name)


def control_figures(
    spark: SparkSession, layer: str, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each relation's row count and, for marts, its control total. Shared DataFrames are scanned only once."""
    names_by_df_id: dict[int, list[str]] = {}
    for name, df in relations.items():
        names_by_df_id.setdefault(id(df), []).append(name)

    def compute_metrics(names: list[str]) -> DataFrame:
        total_expr = (
            f"sum({CONTROL_COLUMNS[names[0]]})" if layer == "mart" else "double(NULL)"
        )
        metrics = relations[names[0]].selectExpr(
            "count(*) AS n_rows", f"{total_expr} AS control_total"
        )
        relation_expr = f"explode(split('{','.join(names)}', ',')) AS relation"
        return checkpointed(
            metrics.selectExpr(
                relation_expr,
                f"'{layer}' AS layer",
                f"{layer == 'mart'} AS is_stored",
                "*",
            )
        )

    return union_by_name(
        run_concurrently(
            spark,
            [partial(compute_metrics, names) for names in names_by_df_id.values()],
        )
    )


def build_marts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    namespace: str | None = None,
) -> DataFrame:
    """Publish the views and overwrite the six marts in one commit. Returns row counts and control totals.

    With a `namespace`, all 19 relations also get persistent catalog entries, for readers in other sessions and tools.
    """
    book = Book.at(spark, source)
    warehouse = Warehouse.open(spark, target, "build_marts")

    def compute_layer_metrics(
        layer: str, relations: Callable[[], Mapping[str, DataFrame]]
    ) -> DataFrame:
        return control_figures(spark, layer, relations())

    publish_views(book)
    with warehouse.draft() as draft:
        layer_builders = {
            "staging": partial(staging_relations, book),
            "intermediate": partial(countable_relations, book),
            "mart": MartBuilder(book, draft).store_all,
        }
        metrics = run_concurrently(
            spark,
            [
                partial(compute_layer_metrics, *layer)
                for layer in layer_builders.items()
            ],
        )
        catalog.publish_on_commit(draft, namespace, source, {})
    return union_by_name(metrics)


def _refresh_mart(
    name: str, spark: SparkSession, source: str, target: str | None
) -> DataFrame:
    with Warehouse.open(spark, target, name).draft() as draft:
        return MartBuilder(Book.at(spark, source), draft).store(name)


def paid_triangle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write cumulative paid losses by accident year and development month."""
    return _refresh_mart("paid_triangle", spark, source, target)


def incurred_triangle(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write paid, reserved and incurred losses by accident year at every year end."""
    return _refresh_mart("incurred_triangle", spark, source, target)


def cumulative_ldf(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the mean loss development factor and its cumulative product for each development step."""
    return _refresh_mart("cumulative_ldf", spark, source, target)


def ultimate_loss(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each accident year's latest incurred loss times the running product of the development factors."""
    return _refresh_mart("ultimate_loss", spark, source, target)


def loss_ratio_by_year(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each accident year's ultimate loss and loss ratio across successive valuations."""
    return _refresh_mart("loss_ratio_by_year", spark, source, target)


def exposure_alignment(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write earned exposure and premium by year and region, joined to the year's total ultimate loss."""
    return _refresh_mart("exposure_alignment", spark, source, target)


def chain_ladder_ultimate(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write each accident year's projected ultimate loss: its latest incurred loss times the factor to ultimate."""
    return _refresh_mart("chain_ladder_ultimate", spark, source, target)
