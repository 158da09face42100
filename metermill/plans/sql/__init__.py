"""Reference implementations of the plans in plain DuckDB SQL, one file per query.

The queries are written for clarity rather than scale, and the tests compare the Spark plans
against them. Each file declares the queries it depends on in a line starting with ``-- uses:``.
"""

from importlib import resources

_SQL_DIR = resources.files(__name__)
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of all queries, including intermediate ones."""
    filenames = (entry.name for entry in _SQL_DIR.iterdir())
    return sorted(
        filename.removesuffix(".sql")
        for filename in filenames
        if filename.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for a query. Its dependencies must exist as tables when it runs."""
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return the direct and transitive dependencies of ``name`` in topological order."""
    dependencies = []
    for line in statement(name).splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in map(
                str.strip, line.removeprefix(_USES_PREFIX).split(",")
            ):
                dependencies += [*resolve_dependencies(dependency), dependency]
    return list(dict.fromkeys(dependencies))


def build_standalone_query(name: str) -> str:
    """Build a query that reads only the raw tables, with its dependencies included as CTEs."""
    ctes = [
        f"{dependency} AS MATERIALIZED (\n{statement(dependency)})"
        for dependency in resolve_dependencies(name)
    ]
    with_clause = "WITH " + ",\n".join(ctes) + "\n" if ctes else ""
    return f"{with_clause}SELECT * FROM (\n{statement(name)})"
