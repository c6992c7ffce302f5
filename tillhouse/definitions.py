"""Reference implementations of the named queries in plain DuckDB SQL.

Each package keeps these statements in its `sql` directory. They are written for clarity rather than
scale, share no logic with the Spark code, and provide the expected results for the tests. A
`-- uses: a, b` line declares a statement's dependencies on other statements.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load a statement as a self-contained query over views named after the input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text())


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in sql.splitlines():
            deps = (
                line.removeprefix(_USES_DIRECTIVE).split(",")
                if line.startswith(_USES_DIRECTIVE)
                else []
            )
            for name in map(str.strip, deps):
                if name not in ctes:
                    body = _SQL_FILES[name].read_text()
                    collect_dependencies(body)
                    ctes[name] = body

    collect_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
