"""Helpers for comparing a DataFrame with a SQL query result, ignoring row order."""

import io
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    # Parquet statistics exclude NaN, so DuckDB must not use them to evaluate comparisons.
    connection.execute(
        "SET disabled_optimizers = 'statistics_propagation,filter_pushdown'"
    )
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def sorted_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return rows in a deterministic order, replacing NaN with a string so it compares equal."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in sorted_table.columns
    ]
    return list(zip(*columns))


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(sorted_rows(actual), sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the result of running `sql` on the dataset in DuckDB."""
    with connect_duckdb(data_dir) as connection:
        assert_same_rows(actual, pa.table(connection.sql(sql)))


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    with redirect_stdout(io.StringIO()) as explain_output:
        df.explain()
    return explain_output.getvalue().split("== Initial Plan ==")[0]


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Count the rows `read`, `shuffled` and `written` by the stages run inside the block.

    The yielded counter is populated on exit. `per_task` is the maximum, across stages, of the
    average number of shuffle records read per task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    first_stage_id = scala_context.dagScheduler().nextStageId()
    counts = Counter()
    yield counts
    scala_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, scala_context.dagScheduler().nextStageId())
    # At the retention limit, Spark evicts skipped stages first, regardless of age. Those processed
    # no rows, and the rest are retained as long as the block runs few enough stages.
    assert len(stage_ids) < int(spark.conf.get("spark.ui.retainedStages", "1000")) / 2
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )
        rows_per_task = stage.shuffleReadRecords() // max(stage.numTasks(), 1)
        counts["per_task"] = max(counts["per_task"], rows_per_task)


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
