"""Load months from a table of records into the raw layer.

Records are trips with a `source_month` and a `record_id` that increases with their position in
the month. A month's tables and its ledger entry are committed together, and each write overwrites
the month, so loads are idempotent and safe to rerun after an interruption.
"""

import logging
from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripstrata.functions.months import month_range, resolve_run_date
from tripstrata.layout import LINEAGE_COLUMNS, TRIP_SCHEMA
from tripstrata.operators.conform import (
    SchemaChange,
    compare_schemas,
    conform_to_schema,
)
from tripstrata.operators.contexts import require_valid_contexts, with_processed_date
from tripstrata.operators.joins import union_all
from tripstrata.operators.numbering import block_bits_for_writing
from tripstrata.plans.keys import count_rows_by_month, with_trip_id
from tripstrata.runtime.workspace import create_workspace
from tripstrata.sources.dataset import RUN_DATE, read_table
from tripstrata.sources.raw_layer import RawLayer
from tripstrata.sources.tables import create_metadata_df

logger = logging.getLogger(__name__)

MONTHS_PER_COMMIT = 12


def assign_output_keys(
    records: DataFrame, n_rows: int, run_date: str, sections: Sequence[str] = ()
) -> DataFrame:
    """Replace `record_id` with `trip_id` and `processed_date`; partition for large output files."""
    parallelism = records.sparkSession.sparkContext.defaultParallelism
    block_bits = block_bits_for_writing(n_rows, parallelism)
    numbered_df = with_trip_id(
        records, sections=sections, block_bits=block_bits, reused=True
    )
    return with_processed_date(numbered_df, run_date).drop("record_id", *sections)


def build_load_report(
    spark: SparkSession, statuses: Mapping[str, str], row_counts: Mapping[str, int]
) -> DataFrame:
    """Log each month's status and return it with the number of rows written by this run."""
    for month, status in statuses.items():
        logger.info("%s: %s", month, status)
    rows = [
        (month, status, row_counts.get(month, 0)) for month, status in statuses.items()
    ]
    return create_metadata_df(
        spark, rows, "source_month string, status string, n_rows bigint"
    )


def load_all_months(
    records: DataFrame,
    layer: RawLayer,
    run_date: str | None = None,
    sections: Sequence[str] = (),
) -> dict[str, int]:
    """Load every month in `records`, overwriting earlier loads. Return row counts by month."""
    counts = count_rows_by_month(records)
    _commit(records, counts, layer, resolve_run_date(run_date), sections)
    return counts


def load_new_months(
    records: DataFrame,
    start: str,
    end: str,
    layer: RawLayer,
    run_date: str | None = None,
    months_per_commit: int = MONTHS_PER_COMMIT,
) -> DataFrame:
    """Load the months in a range that are not yet in the ledger, and return each month's status.

    A month is `skipped`, `loaded`, or `missing` if it has no rows. Months are written in batches
    of `months_per_commit`: larger batches take fewer passes, while smaller ones lose less work if
    the run is interrupted.
    """
    months = month_range(start, end)
    run_date = resolve_run_date(run_date)
    require_valid_contexts(records.drop(*LINEAGE_COLUMNS).columns, layer.contexts)
    loaded_months = layer.ledger.months()
    counts = count_rows_by_month(
        _filter_months(
            records, [month for month in months if month not in loaded_months]
        )
    )
    for batch in map(dict, batched(counts.items(), months_per_commit)):
        _commit(_filter_months(records, list(batch)), batch, layer, run_date)
    statuses = {
        month: (
            "skipped"
            if month in loaded_months
            else "loaded" if month in counts else "missing"
        )
        for month in months
    }
    return build_load_report(layer.spark, statuses, counts)


def load_mixed_schemas(
    sources: Mapping[str, DataFrame], layer: RawLayer, run_date: str | None = None
) -> dict[str, list[SchemaChange]]:
    """Conform sources to the current schema, load them, and return each one's schema changes.

    Missing columns are filled with null, narrower numeric types are widened and unmapped columns
    are dropped. If several sources share a month, its rows are numbered in `sources` order.
    """
    changes = {
        name: compare_schemas(records.drop(*LINEAGE_COLUMNS).schema, TRIP_SCHEMA)
        for name, records in sources.items()
    }
    for name, differences in changes.items():
        for difference in differences:
            logger.info("%s: %s is %s", name, difference.column_name, difference.change)
    conformed_df = union_all(
        conform_to_schema(records, TRIP_SCHEMA, keep=LINEAGE_COLUMNS).withColumn(
            "_layout", lit(position)
        )
        for position, records in enumerate(sources.values())
    )
    load_all_months(conformed_df, layer, run_date, sections=["_layout"])
    return changes


def _filter_months(records: DataFrame, months: list[str]) -> DataFrame:
    return records.filter(col("source_month").isin(months))


def _commit(
    records: DataFrame,
    counts: Mapping[str, int],
    layer: RawLayer,
    run_date: str,
    sections: Sequence[str] = (),
) -> None:
    if counts:
        keyed_df = assign_output_keys(records, sum(counts.values()), run_date, sections)
        layer.load(keyed_df, counts, run_date)


def incremental_ingest(
    spark: SparkSession, data_dir: str, start: str = "2024-11", end: str = "2025-06"
) -> DataFrame:
    """Load the months in a range that are not in the dataset's ledger; return the rows written."""
    layer = RawLayer(spark, create_workspace(spark, "raw"))
    layer.ledger.adopt(read_table(spark, data_dir, "loaded_months"))
    load_new_months(read_table(spark, data_dir, "trips"), start, end, layer, RUN_DATE)
    return layer.rejoined()


def schema_drift_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load months with the legacy and current schemas into one layer, and return its rows."""
    layer = RawLayer(spark, create_workspace(spark, "raw"))
    sources = {
        name: read_table(spark, data_dir, name) for name in ("legacy_trips", "trips")
    }
    load_mixed_schemas(sources, layer, RUN_DATE)
    return layer.rejoined()
