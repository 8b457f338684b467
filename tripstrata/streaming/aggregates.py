"""Streaming aggregations over trips.

State grows with the time range and the number of companies, boroughs or bases, but not with the
number of trips. Each batch is partially aggregated before the shuffle, so hot keys cause no skew.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lag, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripstrata.functions.clock import epoch_hour, truncate_to_hour, wait_seconds
from tripstrata.layout import TRIP_COLUMNS
from tripstrata.operators.profile import missing_rates
from tripstrata.operators.zones import with_zone_columns
from tripstrata.sources.keyed_table import UpsertTable, year_period
from tripstrata.streaming.job import StreamJob

SESSION_GAP_HOURS = 6


def upsert_changes(agg_df: DataFrame, table: UpsertTable) -> DataStreamWriter:
    """Return a writer that upserts each batch's changed aggregate rows into `table`."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # A replayed batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.append(batch_df, batch_id)

    return agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


class NullProfileStream(StreamJob):
    """Maintains the count and rate of missing values per company and column."""

    @cached_property
    def table(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "hvfhs_license_num string, column_name string,"
            " n_rows bigint, null_count bigint, null_rate double"
        )
        key = ["hvfhs_license_num", "column_name"]
        return UpsertTable(
            self.spark, self.output_dir, schema, lit(0), key, "column_name"
        )

    def writer(self) -> DataStreamWriter:
        profile_df = missing_rates(
            self.arrivals(), TRIP_COLUMNS, by=["hvfhs_license_num"]
        )
        return upsert_changes(profile_df, self.table)

    def read(self) -> DataFrame:
        return self.table.current()


class HourlyDemandStream(StreamJob):
    """Maintains pickup counts and mean wait per hour and borough. Late rows update their hour."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, job_dir: str, zones: DataFrame
    ):
        super().__init__(spark, landing_dir, job_dir)
        self.zones = zones

    @cached_property
    def table(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "hour_start timestamp_ntz, borough string, n_trips bigint, mean_wait_seconds double"
        )
        period = year_period("hour_start")
        key = ["hour_start", "borough"]
        return UpsertTable(
            self.spark, self.output_dir, schema, period, key, "hour_start"
        )

    def writer(self) -> DataStreamWriter:
        pickups_df = self.arrivals().dropna(subset="pickup_datetime")
        demand_df = (
            with_zone_columns(pickups_df, self.zones, "borough", ends=["pickup"])
            .withColumn("wait", wait_seconds())
            .groupBy(
                truncate_to_hour("pickup_datetime").alias("hour_start"),
                col("pickup_borough").alias("borough"),
            )
            .agg(
                count("*").alias("n_trips"),
                expr("avg(if(wait >= 0, wait, NULL))").alias("mean_wait_seconds"),
            )
        )
        return upsert_changes(demand_df, self.table)

    def read(self) -> DataFrame:
        return self.table.current()


class BaseActivityStream(StreamJob):
    """Sessionizes each base's pickups, starting a new session after a gap of more than six hours.

    The state is the first pickup, last pickup and trip count in each six-hour slot. A gap that long
    cannot occur within a slot, so sessions can be derived exactly from the slots, and a late row
    that bridges a gap merges two sessions without any retractions.
    """

    @cached_property
    def table(self) -> UpsertTable:
        schema = StructType.fromDDL(
            "dispatching_base_num string, slot bigint,"
            " first_pickup timestamp_ntz, last_pickup timestamp_ntz, n_trips bigint"
        )
        slots_per_year = 365 * 24 // SESSION_GAP_HOURS
        period = floor(col("slot") / slots_per_year).cast("int")
        key = ["dispatching_base_num", "slot"]
        return UpsertTable(self.spark, self.output_dir, schema, period, key, "slot")

    def writer(self) -> DataStreamWriter:
        slot = floor(epoch_hour("pickup_datetime") / SESSION_GAP_HOURS)
        slots_df = (
            self.arrivals()
            .dropna(subset=["dispatching_base_num", "pickup_datetime"])
            .groupBy("dispatching_base_num", slot.alias("slot"))
            .agg(
                F.min("pickup_datetime").alias("first_pickup"),
                F.max("pickup_datetime").alias("last_pickup"),
                count("*").alias("n_trips"),
            )
        )
        return upsert_changes(slots_df, self.table)

    def read(self) -> DataFrame:
        base_window = Window.partitionBy("dispatching_base_num").orderBy("slot")
        gap = col("first_pickup") - lag("last_pickup").over(base_window)
        return (
            self.table.current()
            .withColumn(
                "follows_pause", gap > expr(f"INTERVAL {SESSION_GAP_HOURS} HOURS")
            )
            .withColumn("spell", count_if("follows_pause").over(base_window))
            .groupBy("dispatching_base_num", "spell")
            .agg(
                F.min("first_pickup").alias("first_pickup"),
                F.max("last_pickup").alias("last_pickup"),
                F.sum("n_trips").alias("n_trips"),
            )
            .drop("spell")
        )
