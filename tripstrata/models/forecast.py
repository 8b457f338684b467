"""Forecast each zone's daily pickups from its recent level and weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    exp,
    expr,
    flatten,
    greatest,
    lit,
    median,
    percentile,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    trunc,
    try_divide,
    weekday,
    when,
)

from tripstrata.functions.clock import to_local_date
from tripstrata.functions.months import parse_month_start as first_day_of
from tripstrata.reports.demand import count_daily_pickups, fill_missing_days
from tripstrata.runtime.workspace import checkpoint
from tripstrata.sources.dataset import read_tables

# The citywide level uses a short lookback; zone shares use a slower exponential decay.
LEVEL_DAYS = 14
HALF_LIFE_DAYS = 35
# Counts more than this many standard deviations above the zone's rolling median are downweighted.
SPIKE_DEVIATIONS = 4
# Typical relative variation in a zone's daily count, on top of Poisson noise.
DAILY_VARIATION = 0.3
# A zone needs about this many pickups on a weekday for its own seasonality to outweigh the city's.
SEASONALITY_PRIOR_PICKUPS = 200


def forecast_pickups(
    trips_df: DataFrame, zones: DataFrame, first_day: date, n_days: int = 7
) -> DataFrame:
    """Return forecast and actual pickups per zone and day, trained on data before `first_day`.

    The baseline is the zone's share of all pickups times the citywide forecast for the weekday.
    It is adjusted towards the zone's own weekday history, more strongly for high-volume zones.
    Recent days get more weight. Months with no source file (by `source_month`) are treated as
    missing rather than as zero demand, and one-off spikes are downweighted within their zone.
    """
    daily_df = checkpoint(count_daily_pickups(trips_df))
    days = _covered_days(trips_df.filter(to_local_date("pickup_datetime") < first_day))
    history_df = checkpoint(_dampen_spikes(daily_df, zones, days))
    observed_df = history_df.groupBy("location_id", "weekday").agg(
        expr("sum(recency * n_pickups)").alias("observed")
    )
    city_totals_df = _forecast_city_totals(history_df)

    zone_share = try_divide(
        F.sum("observed").over(Window.partitionBy("location_id")), "all_observed"
    )
    zone_seasonality = (col("observed") + SEASONALITY_PRIOR_PICKUPS) / (
        zone_share * col("city_observed") + SEASONALITY_PRIOR_PICKUPS
    )
    forecasts_df = observed_df.join(city_totals_df, "weekday").withColumn(
        "forecast", zone_share * zone_seasonality * col("city_forecast")
    )
    return (
        fill_missing_days(
            daily_df, zones, first_day, first_day + timedelta(days=n_days - 1)
        )
        .withColumn("weekday", weekday("pickup_date"))
        .join(forecasts_df, ["location_id", "weekday"], "left")
        .select(
            "location_id",
            "pickup_date",
            col("n_pickups").alias("actual_pickups"),
            coalesce("forecast", lit(0.0)).alias("forecast_pickups"),
        )
    )


def _covered_days(history_df: DataFrame) -> Column:
    """Return the dates from each source file's first to last in-month pickup, newest first."""
    file_days_df = (
        history_df.select("source_month", to_local_date("pickup_datetime").alias("day"))
        .distinct()
        .filter(trunc("day", "month") == first_day_of("source_month"))
        .groupBy("source_month")
        .agg(sequence(F.min("day"), F.max("day")).alias("days"))
    )
    return file_days_df.agg(
        sort_array(flatten(collect_list("days")), asc=False)
    ).scalar()


def _dampen_spikes(daily_df: DataFrame, zones: DataFrame, days: Column) -> DataFrame:
    """Return spike-dampened pickups and a `recency` weight for each zone and covered day.

    The further a count exceeds the zone's centred 7-day rolling median, the more it is shrunk
    towards that median. Low counts are unchanged, and zones are processed independently.
    """
    week_window = Window.partitionBy("location_id").orderBy("age").rowsBetween(-3, 3)
    count = col("n_pickups")
    rolling_median = col("typical")
    z_score = (count - rolling_median) / sqrt(
        1 + rolling_median + (DAILY_VARIATION * rolling_median) ** 2
    )
    weight = exp(-(greatest(z_score / SPIKE_DEVIATIONS - 1, lit(0.0)) ** 2))
    return (
        zones.select("location_id", days.alias("days"))
        .select("location_id", posexplode("days").alias("age", "pickup_date"))
        .join(daily_df, ["location_id", "pickup_date"], "left")
        .fillna({"n_pickups": 0})
        .withColumn("typical", percentile("n_pickups", 0.5).over(week_window))
        .select(
            "location_id",
            "age",
            weekday("pickup_date").alias("weekday"),
            F.pow(0.5, col("age") / HALF_LIFE_DAYS).alias("recency"),
            (rolling_median + weight * (count - rolling_median)).alias("n_pickups"),
        )
    )


def _forecast_city_totals(history_df: DataFrame) -> DataFrame:
    """Forecast citywide totals per weekday, with recency-weighted weekday and overall pickups.

    The unpartitioned windows are small, with at most one row per calendar day.
    """
    totals_df = history_df.groupBy("age", "weekday", "recency").agg(
        F.sum("n_pickups").alias("total")
    )
    week_window = Window.orderBy("age").rowsBetween(-3, 3)
    global_window = Window.partitionBy()
    seasonality = median(try_divide("total", "typical")).over(
        Window.partitionBy("weekday")
    )
    recent_level = when(col("age") < LEVEL_DAYS, try_divide("total", "rhythm"))
    return (
        totals_df.withColumn("typical", percentile("total", 0.5).over(week_window))
        .withColumn("rhythm", seasonality)
        .withColumn("level", median(recent_level).over(global_window))
        .groupBy("weekday")
        .agg(
            expr("max(level * rhythm)").alias("city_forecast"),
            expr("sum(recency * total)").alias("city_observed"),
        )
        .withColumn("all_observed", F.sum("city_observed").over(global_window))
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 7, 25)
) -> DataFrame:
    """Return forecast and actual pickups per zone, by default for the last staged week."""
    trips_df, zones = read_tables(spark, data_dir, "trips", "zones")
    return forecast_pickups(trips_df, zones, first_day)
