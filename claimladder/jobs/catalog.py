"""Publish a warehouse's views and marts as persistent, documented catalog views for other sessions and tools.

The 19 public names are stable. They are backed by one view per source and one view over all six marts, which the
warehouse repoints after every commit from any job. Readers therefore always see complete relations, current sources
and marts that switch atomically. The views last as long as the catalog; persisting across applications needs a metastore.
"""

from collections.abc import Mapping
from functools import partial

from claimladder.jobs.feeds import MERGED_TABLES
from claimladder.operators.joins import hot_keys
from claimladder.plans.descriptions import DESCRIPTIONS
from claimladder.plans.view_sql import INTERMEDIATE_SQL, SALTED_JOIN_KEYS, STAGING_SQL
from claimladder.session import run_concurrently
from claimladder.sources import names
from claimladder.sources.names import View, namespace_of
from claimladder.sources.readers import read_source, build_source_relation_sql
from claimladder.sources.schemas import MARTS, RAW_SCHEMAS
from claimladder.sources.warehouse import Draft, Warehouse

LAYERS = {
    "staging": tuple(STAGING_SQL),
    "intermediate": tuple(INTERMEDIATE_SQL),
    "mart": MARTS,
}


def resolve_namespace(warehouse: Warehouse, requested: str | None) -> str:
    """Return the requested namespace, falling back to the saved one, then to a default derived from the warehouse."""
    return (
        namespace_of(warehouse.version(), requested)
        or f"reserving_{names.get_owner_id(warehouse.root)}"
    )


def publish_on_commit(
    draft: Draft, namespace: str | None, location: str, tables: Mapping[str, str]
) -> None:
    """On commit, publish the draft's marts and views over the book at `location`, with `tables` overriding sources.

    If a feed is later merged into a source, its view switches to the merged table. This is a no-op unless a namespace
    is given or already saved. Raises `NameConflictError` if a view name belongs to another owner.
    """
    if not (target_namespace := namespace_of(draft, namespace)):
        return
    views = {
        f"source_{name}": _build_source_view(
            draft, str(location), name, tables.get(name)
        )
        for name in RAW_SCHEMAS
    }
    views |= {
        "live_marts": _build_live_marts_view(),
        "hot_keys": _build_hot_keys_view(draft, str(location), tables),
    }
    mart_queries = {
        mart: f"SELECT {mart}.* FROM {{0}}.live_marts WHERE mart = '{mart}'"
        for mart in MARTS
    }
    for name, query in (STAGING_SQL | INTERMEDIATE_SQL | mart_queries).items():
        comment, columns = DESCRIPTIONS[name]
        level = 1 + max(
            view.level
            for view_name, view in views.items()
            if f"{{0}}.{view_name}" in query
        )
        query = f"SELECT {', '.join(columns)} FROM ({query.format(target_namespace)})"
        views[name] = View(
            query, comment, level, columns, counts=name if name in MARTS else None
        )
    names.claim(draft, namespace, views)


def publish(
    warehouse: Warehouse,
    namespace: str | None,
    location: str,
    tables: Mapping[str, str],
) -> None:
    """Like `publish_on_commit`, but for already committed data. Commits only if the view definitions change."""
    version = warehouse.version()
    publish_on_commit(draft := Draft(version), namespace, location, tables)
    if draft.marks != version.marks:
        draft.commit()
    warehouse.repoint_names()


def _build_source_view(
    draft: Draft, location: str, name: str, table: str | None
) -> View:
    schema = RAW_SCHEMAS[name]
    casts = ", ".join(
        f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    raw_relation = (
        None if table else build_source_relation_sql(draft.spark, location, name)
    )
    if not table and MERGED_TABLES.get(name) not in draft.tables:
        table = MERGED_TABLES.get(name)
    comment = f"One row of {name} as it now stands."
    return View(
        f"SELECT {casts} FROM {table or raw_relation}",
        comment,
        reads={table: raw_relation} if table else {},
    )


def _build_live_marts_view() -> View:
    """Build a union of all marts, with one struct column per mart. Filtering on `mart` prunes the other five."""
    queries = []
    for mart in MARTS:
        columns = ", ".join(
            f"{'struct(*)' if name == mart else 'NULL'} AS {name}" for name in MARTS
        )
        queries.append(f"SELECT '{mart}' AS mart, {columns} FROM {mart} AS stored")
    return View(
        " UNION ALL ".join(queries),
        "One row of any of the six marts.",
        reads=dict.fromkeys(MARTS),
    )


def _build_hot_keys_view(
    draft: Draft, location: str, tables: Mapping[str, str]
) -> View:
    """Build a view of the hot keys to salt, precomputed for readers. A stale list can cause skew but never data loss."""

    def collect_hot_key_values(name: str) -> list[str]:
        df = (
            draft.read(tables[name])
            if name in tables
            else read_source(draft.spark, location, name)
        )
        join_key, salt_by = SALTED_JOIN_KEYS[name]
        hot_key_rows = hot_keys(df, [join_key], salt_by).collect()
        return [
            f"('{name}', string(X'{value.encode().hex()}'), {n_salts})"
            for value, n_salts in hot_key_rows
        ]

    rows = sum(
        run_concurrently(
            draft.spark,
            [partial(collect_hot_key_values, name) for name in SALTED_JOIN_KEYS],
        ),
        ["('', '', 1)"],
    )
    query = f"SELECT * FROM VALUES {', '.join(rows)} AS hot (source_name, hot_key, n_salts) WHERE n_salts > 1"
    return View(
        query,
        "One policy or claim with so many rows that the views spread them over several tasks.",
    )
