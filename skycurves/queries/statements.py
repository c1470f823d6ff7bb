"""Load the unoptimised reference SQL that defines the expected query results."""

import re
from functools import cache
from pathlib import Path

# Expansion of the `separation(a, b)` SQL macro: the angle in arcsec between two rows' positions.
_HAVERSINE = (
    r"(7200 * degrees(asin(least(1, sqrt(pow(sin(radians(\1.dec - \2.dec) / 2), 2)"
    r" + cos(radians(\1.dec)) * cos(radians(\2.dec))"
    r" * pow(sin(radians(\1.ra - \2.ra) / 2), 2))))))"
)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _files()


def read_statement(name: str) -> str:
    """Read `<name>.sql` and expand its macros. It may reference other SQL files as tables."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\bseparation\((\w+), (\w+)\)", _HAVERSINE, sql)


def resolve_dependencies(name: str) -> list[str]:
    """Return an SQL file's direct and transitive dependencies in topological order."""
    tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", read_statement(name))
    direct_deps = (table for table in dict.fromkeys(tables) if table in _files())
    return list(
        dict.fromkeys(
            dep
            for table in direct_deps
            for dep in [*resolve_dependencies(table), table]
        )
    )


def statement(name: str) -> str:
    """Build a self-contained DuckDB query over the input tables, inlining dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{read_statement(cte_name)}\n)"
        for cte_name in [*resolve_dependencies(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
