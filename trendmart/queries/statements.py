"""Reference implementations of the queries in plain DuckDB SQL, used to independently verify the Spark code.

Each file in ``sql`` is a single SELECT over the feeds. A ``-- uses: a, b`` directive declares other files as
dependencies that can be queried as tables. ``a=c`` overrides ``a`` with file ``c``, including in transitive
dependencies. The statements use the default reporting period.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_statement(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Return the SQL for ``name``, with its dependencies prepended as common table expressions."""
    overrides: dict[str, str] = {}
    ctes: dict[str, str] = {}

    def add_cte(table: str) -> None:
        sql = (_SQL_DIR / f"{overrides.get(table, table)}.sql").read_text(
            encoding="utf-8"
        )
        directives = (
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        dependencies = [
            entry.strip().partition("=")
            for directive in directives
            for entry in directive.split(",")
        ]
        overrides.update(
            {
                dependency: override
                for dependency, _, override in dependencies
                if override
            }
        )
        for dependency, _, _ in dependencies:
            if dependency not in ctes:
                add_cte(dependency)
        ctes[table] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{table} AS (\n{sql})" for table, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
