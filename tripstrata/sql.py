"""Loader for the DuckDB reference SQL that defines each query's expected result."""

from importlib.resources import files
from types import ModuleType


def load_sql(module: ModuleType, name: str) -> str:
    """Read `sql/<name>.sql` from a module's package. The SQL expects dataset tables as views."""
    return (files(module.__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
