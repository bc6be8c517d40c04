"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps its statements in its `sql` folder, one per file. They favour clarity over
scalability, which makes them an independent check on the Spark code. A file that begins with
`-- uses: a, b` can select from the statements `a` and `b` as if they were views.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of `sql`, keyed by name, in topological order."""
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(sql):
        for name in names.split(", "):
            dependencies |= {
                **_resolve_dependencies(_read_sql_file(name)),
                name: _read_sql_file(name),
            }
    return dependencies


def inline_dependencies(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs, so that it needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load the named statement as standalone SQL, with its dependencies inlined."""
    return inline_dependencies(_read_sql_file(name))
