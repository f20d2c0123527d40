"""Brute-force DuckDB SQL reference implementations of this package's queries, used to cross-check the Spark code."""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"

NEAR_DUPLICATES_SQL = (_SQL_DIR / "near_duplicates.sql").read_text(encoding="utf-8")
REPEATED_LINES_SQL = (_SQL_DIR / "repeated_lines.sql").read_text(encoding="utf-8")
