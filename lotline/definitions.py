"""Reference SQL definitions for the Spark jobs.

Each ``sql/NAME.sql`` file next to the code is the DuckDB equivalent of a Spark job, not optimized for scale.
The files serve as a readable specification, and the tests compare job output against them.
A ``-- uses: a, b`` line declares the other definitions that a file depends on.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses:(.*)$", re.MULTILINE)


@cache
def definition_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_definition(name: str) -> str:
    """Load the named definition as a self-contained SQL statement over the landed tables."""
    return inline_dependencies(definition_files()[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as CTEs."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for name in " ".join(_USES_PATTERN.findall(statement)).replace(",", " ").split():
        if name not in dependencies:
            sql = definition_files()[name].read_text(encoding="utf-8")
            _collect_dependencies(sql, dependencies)
            dependencies[name] = sql
