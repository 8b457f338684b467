"""Split a wide table vertically into one table per context, and rejoin the tables."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripstrata.functions.months import resolve_run_date
from tripstrata.layout import CONTEXTS, ContextMap
from tripstrata.operators.joins import merge_join


class ContextMapError(ValueError):
    """Raised when the context map does not assign every column to exactly one table."""


class ColumnAssignment(NamedTuple):
    """The result of validating one column against a context map.

    The status is `missing` (listed, but not in the table), `duplicate` (listed more than once),
    `unassigned` (in the table, but not listed) or `ok`.
    """

    column_name: str
    n_listed: int
    status: str


def check_contexts(
    columns: Iterable[str], contexts: ContextMap = CONTEXTS
) -> list[ColumnAssignment]:
    """Return the status of every column in the table or the map, ignoring case as Spark does."""
    listed_cols = [name for names in contexts.values() for name in names]
    n_listed = Counter(name.lower() for name in listed_cols)
    table_cols = {name.lower(): name for name in columns}

    def get_status(key: str) -> str:
        if key not in table_cols:
            return "missing"
        return {0: "unassigned", 1: "ok"}.get(n_listed[key], "duplicate")

    original_names = {name.lower(): name for name in listed_cols} | table_cols
    return [
        ColumnAssignment(name, n_listed[key], get_status(key))
        for key, name in original_names.items()
    ]


def require_valid_contexts(
    columns: Iterable[str], contexts: ContextMap = CONTEXTS
) -> None:
    """Raise ContextMapError listing all missing, duplicate and unassigned columns, if any."""
    violations = [
        f"{assignment.column_name} is {assignment.status}"
        for assignment in check_contexts(columns, contexts)
        if assignment.status != "ok"
    ]
    if violations:
        raise ContextMapError(
            "the context map does not fit the table: " + "; ".join(violations)
        )


def with_processed_date(df: DataFrame, run_date: str | None = None) -> DataFrame:
    """Add `processed_date`, the run date as a `yyyyMMdd` literal."""
    return df.withColumn("processed_date", lit(resolve_run_date(run_date)))


def split_contexts(
    df: DataFrame, keys: Sequence[str], contexts: ContextMap = CONTEXTS
) -> dict[str, DataFrame]:
    """Return one table per context, selecting the keys followed by that context's columns."""
    require_valid_contexts([name for name in df.columns if name not in keys], contexts)
    return {table: df.select(*keys, *columns) for table, columns in contexts.items()}


def rejoin_contexts(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Rebuild the wide table by inner joining all context tables on the keys."""
    return merge_join(tables.values(), keys)
