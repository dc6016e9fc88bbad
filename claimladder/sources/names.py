"""Publish a warehouse's tables as persistent catalog views, and sync them after each commit.

A version stores each view's definition rather than its underlying folders, so the SQL is always generated from the
current version. Every view has an owner property. Catalog objects without one were created outside this library and
are never replaced. If two warehouses claim the same namespace, the most recent claim takes precedence.
"""

import hashlib
import json
import logging
import re
import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from claimladder.session import run_concurrently
from claimladder.sources.files import quote_sql_string

if TYPE_CHECKING:
    from claimladder.sources.warehouse import Draft, Version

OWNER = "claimladder.owner"
ROW_COUNT = "claimladder.n_rows"

_CLAIMED = "claimladder.claimed"
_DEFINITION = "claimladder.definition"
_COUNTED = "claimladder.counted"
_HISTORIES = "claimladder.histories"
_PUBLISHED_NAMES_KEY = "published_names"

logger = logging.getLogger(__name__)


class NameConflictError(RuntimeError):
    """A catalog name is already used by a table or view that this library did not create."""


@dataclass(frozen=True)
class View:
    """A view definition: its query, its comment and optional column comments in `columns`.

    The query may reference views of a lower `level` and the tables in `reads`, which maps each table to a fallback
    relation used until it exists. If the view exposes an entire table, `counts` names it so that its row count is
    stored in the catalog.
    """

    query: str
    comment: str
    level: int = 0
    columns: Mapping[str, str] = field(default_factory=dict)
    reads: Mapping[str, str | None] = field(default_factory=dict)
    counts: str | None = None

    def sql(self, version: "Version") -> str:
        ctes = []
        for table, fallback_relation in self.reads.items():
            table_sql = (
                version.sql(table, namespace_of(version))
                if table in version.tables
                else f"SELECT * FROM {fallback_relation}"
            )
            ctes.append(f"{table} AS ({table_sql})")
        return f"WITH {', '.join(ctes)} {self.query}" if ctes else self.query


def namespace_of(
    version: "Version", requested_namespace: str | None = None
) -> str | None:
    """Validate and return the requested namespace, defaulting to the version's published namespace, if any."""
    if requested_namespace and not re.fullmatch(
        r"\w+(\.\w+)*", requested_namespace, re.ASCII
    ):
        raise ValueError(f"{requested_namespace!r} is not a plain namespace name.")
    return requested_namespace or version.marks.get(_PUBLISHED_NAMES_KEY, {}).get(
        "namespace"
    )


def get_owner_id(root: str) -> str:
    return _digest(root)


def format_sql_properties(properties: Mapping[str, object]) -> str:
    return ", ".join(
        f"{quote_sql_string(key)} = {quote_sql_string(str(value))}"
        for key, value in properties.items()
    )


def create_namespace(spark: SparkSession, namespace: str, root: str) -> None:
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {quote_sql_string(f'{root}/_namespace')}"
    )


def own_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Return the properties of a table or view, or an empty dict if it does not exist.

    Raises `NameConflictError` if it was not created by this library.
    """
    if not spark.catalog.tableExists(name):
        return {}
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    if OWNER not in properties:
        raise NameConflictError(
            f"{name} was made by somebody else. Rename it, or publish in another namespace."
        )
    return properties


def claim(
    draft: "Draft", requested_namespace: str | None, views: Mapping[str, View]
) -> None:
    """Record the views to publish for the draft and all later versions.

    Ownership is only taken from another warehouse when the namespace is explicitly requested.
    """
    spark = draft.spark
    namespace = namespace_of(draft, requested_namespace)
    published = draft.marks.get(_PUBLISHED_NAMES_KEY, {})
    view_properties = run_concurrently(
        spark, [partial(own_properties, spark, f"{namespace}.{name}") for name in views]
    )
    other_claim_times = [
        int(properties[_CLAIMED])
        for properties in view_properties
        if properties and properties[OWNER] != get_owner_id(draft.root)
    ]
    is_new_claim = published.get("namespace") != namespace or (
        requested_namespace and other_claim_times
    )
    claimed_at = (
        max([time.time_ns(), *other_claim_times]) + 1
        if is_new_claim
        else published["claimed"]
    )
    create_namespace(spark, namespace, draft.root)
    view_definitions = {name: asdict(view) for name, view in views.items()}
    draft.marks[_PUBLISHED_NAMES_KEY] = {
        "namespace": namespace,
        "claimed": claimed_at,
        "views": view_definitions,
    }


def sync_catalog(version: "Version", sync_cache: dict[str, dict[str, str]]) -> None:
    """Point a version's catalog views at its tables. This is idempotent, so an interrupted sync is safe to retry.

    `sync_cache` holds the properties synced by earlier calls, which avoids catalog lookups for unchanged views.
    """
    spark = version.spark
    namespace = namespace_of(version)
    if not namespace or not spark.catalog.databaseExists(namespace):
        return
    views = {
        f"{namespace}.{name}": View(**view)
        for name, view in version.marks[_PUBLISHED_NAMES_KEY]["views"].items()
    }

    def sync_if_changed(name: str, view: View) -> None:
        target_properties = {
            OWNER: get_owner_id(version.root),
            _CLAIMED: str(version.marks[_PUBLISHED_NAMES_KEY]["claimed"]),
            _DEFINITION: _digest(view.sql(version), view.comment, view.columns),
            _COUNTED: _digest(view.counts and version.folders(view.counts)),
        }
        if sync_cache.get(name) != target_properties:
            _sync_view(version, name, view, target_properties)
            sync_cache[name] = target_properties

    for level in sorted({view.level for view in views.values()}):
        run_concurrently(
            spark,
            [
                partial(sync_if_changed, name, view)
                for name, view in views.items()
                if view.level == level
            ],
        )


def _sync_view(
    version: "Version", name: str, view: View, target_properties: dict[str, str]
) -> None:
    """Register a view's bucketed tables, update the view, then drop the tables it no longer reads. Files are kept."""
    spark = version.spark
    namespace = namespace_of(version)
    try:
        current_properties = own_properties(spark, name)
    except NameConflictError:
        current_properties = None
    if current_properties is None or int(current_properties.get(_CLAIMED, 0)) > int(
        target_properties[_CLAIMED]
    ):
        logger.warning(
            "%s has been taken over, and no longer follows %s.", name, version.root
        )
        return
    if target_properties.items() <= current_properties.items():
        return
    history_tables = {
        history_name: table
        for table in view.reads
        if (history_name := version.history_name(table, namespace))
    }
    for table in history_tables.values():
        version.register_history(
            table, namespace, format_sql_properties({OWNER: target_properties[OWNER]})
        )
    row_count_property = (
        {ROW_COUNT: version.read(view.counts).count()} if view.counts else {}
    )
    _create_or_alter_view(
        version,
        name,
        view,
        current_properties,
        target_properties | row_count_property | {_HISTORIES: " ".join(history_tables)},
    )
    for history_name in set(current_properties.get(_HISTORIES, "").split()) - set(
        history_tables
    ):
        if own_properties(spark, history_name):
            spark.sql(f"DROP TABLE {history_name}")


def _create_or_alter_view(
    version: "Version",
    name: str,
    view: View,
    current_properties: Mapping[str, str],
    target_properties: Mapping[str, object],
) -> None:
    """Create or update a view, preferring the atomic ALTER VIEW so that readers never find it missing.

    An existing view is only recreated when its definition has changed and it has column comments to apply.
    """
    spark = version.spark
    is_redefined = current_properties.get(_DEFINITION) != target_properties[_DEFINITION]
    if current_properties and not (is_redefined and view.columns):
        if is_redefined:
            spark.sql(f"ALTER VIEW {name} AS {view.sql(version)}")
        spark.sql(
            f"ALTER VIEW {name} SET TBLPROPERTIES ({format_sql_properties(target_properties)})"
        )
        return
    columns = ", ".join(
        f"`{column}` COMMENT {quote_sql_string(comment)}"
        for column, comment in view.columns.items()
    )
    spark.sql(
        f"CREATE {'OR REPLACE' if current_properties else ''} VIEW {name} {columns and f'({columns})'}"
        f" COMMENT {quote_sql_string(view.comment)} TBLPROPERTIES ({format_sql_properties(target_properties)}) AS {view.sql(version)}"
    )


def _digest(*values: object) -> str:
    return hashlib.sha256(json.dumps(values).encode()).hexdigest()[:16]
