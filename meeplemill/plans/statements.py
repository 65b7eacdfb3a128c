"""Load the DuckDB reference queries for jobs with exact results.

Each SQL file selects from the input tables and from the dependencies in its ``-- uses:`` line. The
queries are deliberately naive, cross joining requests with games, so that they are independent of
the job implementations the tests compare them to. They never run on Spark.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parents[1]
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all SQL files."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL file as a self-contained statement, including its dependencies."""
    return with_dependencies(_read_sql_file(name))


def with_dependencies(sql: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions (CTEs)."""
    ctes: dict[str, str] = {}

    def add_dependencies(query: str) -> None:
        for name in (
            name for line in _USES_PATTERN.findall(query) for name in line.split(", ")
        ):
            if name not in ctes:
                add_dependencies(_read_sql_file(name))
                ctes[name] = f"{name} AS MATERIALIZED (\n{_read_sql_file(name)})"

    add_dependencies(sql)
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql_file(name: str) -> str:
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
