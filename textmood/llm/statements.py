"""DuckDB SQL reference implementations of the exact jobs, used by the tests to verify results."""

from importlib.resources import files


def get_sql_query(name: str) -> str:
    """Load the named SQL query, which reads from the ``documents`` table."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
