"""Reference SQL queries for validating job output against a second engine.

Each ``<name>.sql`` is stored next to the job it specifies and runs in DuckDB over views of the
input tables. A ``-- uses: a, b`` directive includes the files ``a`` and ``b`` as CTEs. ``a AS c``
substitutes ``a`` for the table or file ``c``, including in dependencies listed after it.
"""

import functools
import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_sql_spec(name: str, defined_aliases: frozenset[str] = frozenset()) -> str:
    """Build the query for ``name``, with a CTE for each dependency not in ``defined_aliases``."""
    sql = sql_spec_files()[name].read_text(encoding="utf-8")
    ctes = []
    for dependency in (
        entry for line in _USES_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        spec_name, _, alias = dependency.partition(" AS ")
        if alias or spec_name not in defined_aliases:
            ctes.append(
                f"{alias or spec_name} AS (\n{build_sql_spec(spec_name, defined_aliases)})"
            )
        if alias:
            defined_aliases |= {alias}
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


@functools.cache
def sql_spec_files() -> dict[str, Path]:
    """Return the paths of all SQL files in the package, keyed by name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
