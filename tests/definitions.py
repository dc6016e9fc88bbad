"""Load the reference definition of each result, written in plain DuckDB SQL over the source tables.

The `sql` folders next to the jobs contain one file per result, and the tests validate the Spark jobs against
them. The queries are not designed to scale and may, for example, cross join claims with months. A file
declares its dependencies on other definitions in lines of the form `-- uses: one, another`. A `${name}`
placeholder inlines a whole definition, which then reads any source tables that the file has redefined.
"""

from functools import cache
from pathlib import Path
from string import Template

import claimladder

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_definitions() -> dict[str, str]:
    paths = Path(claimladder.__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def has_definition(name: str) -> bool:
    return name in _load_definitions()


def _resolve_dependencies(name: str) -> list[str]:
    declarations = [
        line.removeprefix(_DEPENDENCY_PREFIX)
        for line in _load_definitions()[name].splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    direct_deps = " ".join(declarations).replace(",", " ").split()
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def definition(name: str) -> str:
    """Build a self-contained query for a result. The source tables must be registered under their own names."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_definitions()[cte_name]})"
        for cte_name in _resolve_dependencies(name)
    )
    query = Template(f"WITH {ctes}\nSELECT * FROM {name}")
    return query.substitute(
        {
            placeholder: definition(placeholder)
            for placeholder in query.get_identifiers()
        }
    )
