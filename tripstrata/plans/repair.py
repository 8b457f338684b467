"""Repair stored raw tables from their monthly source files.

Key errors are detected from the key columns alone and are rare. Valid rows are therefore copied
without a shuffle, and only source rows that backfill a gap or replace a duplicate id are fetched.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, create_map, explode, isnull, lit, some
from pyspark.sql.types import StructType

from tripstrata.layout import ROW_KEY, RUN_KEY, build_schema
from tripstrata.operators.contexts import rejoin_contexts
from tripstrata.operators.joins import prepare_lookup, broadcast_if_small, union_all
from tripstrata.plans.compaction import removed_rows_table
from tripstrata.plans.keys import with_trip_id
from tripstrata.quality.layer_audit import find_missing_ids, union_keys, stored_runs
from tripstrata.runtime import storage
from tripstrata.runtime.workspace import create_workspace, materialize
from tripstrata.sources.dataset import read_stored_tables, read_table
from tripstrata.sources.raw_layer import MonthlyTable, RawLayer

FILE_KEY = ["source_month", "trip_id"]


def repairs_table(layer: RawLayer) -> MonthlyTable:
    """Return the table of repaired ids per `raw_table`; `n_held` is the row count before repair."""
    schema = build_schema(*ROW_KEY).add("raw_table", "string").add("n_held", "long")
    return MonthlyTable(layer.folder, "repairs", schema)


def unrepaired_table(layer: RawLayer) -> MonthlyTable:
    """Return the table of id ranges no file could repair; `fault` is `gap` or `repeated`."""
    fields = StructType.fromDDL(
        "raw_table string, fault string, first_id bigint, last_id bigint"
    )
    return MonthlyTable(
        layer.folder, "unmended", StructType([*build_schema(*RUN_KEY), *fields])
    )


def repair_raw_layer(
    tables: Mapping[str, DataFrame],
    records: DataFrame,
    output_dir: str,
    ledger: DataFrame | None = None,
) -> RawLayer:
    """Copy every run into a new layer, repairing it from its month's source `records`.

    A source id that appears exactly once in a table is left unchanged. A missing or duplicate id
    gets the source row, and the duplicates go to the removed rows table. Rows not covered by the
    source file are copied as is, as is the `ledger`. The stored tables are not modified.
    """
    spark = records.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(
            f"a repair needs a new folder, but {output_dir} is not empty"
        )
    layer = RawLayer(spark, output_dir)
    runs = stored_runs(tables)
    source_rows = materialize(
        with_trip_id(records.join(runs, "source_month", "left_semi")), "files"
    )
    expected_keys = (
        source_rows.select(FILE_KEY).join(runs, "source_month").select(*ROW_KEY)
    )
    key_errors = materialize(_find_key_errors(tables, expected_keys), "faults")
    repairs = key_errors.filter("is_in_file")

    outputs, removed_dfs = {}, []
    for name, table in tables.items():
        repair_keys = broadcast_if_small(
            repairs.filter(col("raw_table") == name).select(*ROW_KEY)
        )
        replacements = source_rows.join(repair_keys, FILE_KEY).select(table.columns)
        unchanged, replaced = (
            table.join(repair_keys, repair_keys.columns, how)
            for how in ("anti", "semi")
        )
        outputs[layer.tables[name]] = unchanged.unionByName(replacements)
        removed_dfs.append(replaced.withColumn("raw_table", lit(name)))

    gaps = find_missing_ids(
        {n: table.select(*ROW_KEY).union(expected_keys) for n, table in tables.items()}
    )
    unrepaired_dfs = [
        gaps.selectExpr(*RUN_KEY, "table_name", "'gap'", "first_id", "last_id"),
        key_errors.filter("NOT is_in_file").selectExpr(
            *RUN_KEY, "raw_table", "'repeated'", "trip_id", "trip_id"
        ),
    ]
    report_table = unrepaired_table(layer)
    outputs |= {
        removed_rows_table(layer): union_all(removed_dfs),
        repairs_table(layer): repairs,
        report_table: union_all(
            df.toDF(*report_table.schema.names) for df in unrepaired_dfs
        ),
    }
    layer.commit(outputs, [], layer.ledger.read() if ledger is None else ledger)
    return layer


def _find_key_errors(
    tables: Mapping[str, DataFrame], expected_keys: DataFrame
) -> DataFrame:
    """Return each table's duplicate keys and the `expected_keys` it is missing."""
    counts_by_table = create_map(
        *[expr for n in tables for expr in (lit(n), count_if(col("raw_table") == n))]
    )
    return (
        union_all([union_keys(tables, "raw_table"), expected_keys])
        .groupBy(*ROW_KEY)
        .agg(
            some(isnull("raw_table")).alias("is_in_file"), counts_by_table.alias("held")
        )
        .select(*ROW_KEY, "is_in_file", explode("held").alias("raw_table", "n_held"))
        .filter("n_held > 1 OR n_held = 0 AND is_in_file")
    )


def raw_layer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored tables; return the trips covered by a source file, with repair counts."""
    records = read_table(spark, data_dir, "restaged_trips")
    layer = repair_raw_layer(
        read_stored_tables(spark, data_dir),
        records,
        create_workspace(spark, "repaired"),
    )
    monthly_counts = prepare_lookup(records.groupBy("source_month").count())
    is_in_file = col("trip_id").between(0, col("count") - 1)
    filtered_tables = {
        name: table.join(monthly_counts, "source_month")
        .filter(is_in_file)
        .drop("count")
        for name, table in layer.read().items()
    }
    conditions = {"n_refilled": col("n_held") == 0, "n_replaced": col("n_held") > 1}
    repair_counts = (
        repairs_table(layer)
        .read()
        .groupBy(*ROW_KEY)
        .agg(
            *[
                count_if(cond).cast("int").alias(name)
                for name, cond in conditions.items()
            ]
        )
    )
    trips = rejoin_contexts(filtered_tables, ROW_KEY)
    return trips.join(repair_counts, list(ROW_KEY), "left").fillna(
        0, subset=list(conditions)
    )
