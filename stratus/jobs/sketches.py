"""Approximate summaries with bounded error, computed by mergeable sketches.

Each sketch is built per task and merged in the shuffle, so its memory is fixed
per group however many rows the group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.keys import city_key
from stratus.jobs import common as C

# HyperLogLog with 2**14 registers: relative standard error about 0.8%, and exact
# (coupon list) while a day has only a few hundred cities.
HLL_LG_K = 14
# Quantile accuracy: rank error at most 1/10000 of a group's size.
QUANTILE_ACCURACY = 10_000
TOP_CITIES = 20


def _landed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = C.landed_real_readings(spark, tables_dir)
    return readings.select("obs_date", city_key("city", "country").alias("city_key"))


def approx_distinct_cities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct city keys with a reading, per day."""
    return _landed_keys(spark, tables_dir).groupBy("obs_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("city_key", HLL_LG_K)).alias("approx_cities")
    )


def approx_temp_quantiles_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10th, 50th and 90th temperature percentile per country and month of the stored readings."""
    readings = C.stored_readings(spark, tables_dir).where(F.col("temp_celsius").isNotNull())
    q = F.percentile_approx("temp_celsius", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    grouped = readings.groupBy(
        "country",
        F.year("obs_date").cast("bigint").alias("year"),
        F.month("obs_date").cast("bigint").alias("month"),
    ).agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return grouped.select(
        "country", "year", "month", "readings",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def approx_top_cities(spark: SparkSession, tables_dir: str, top: int = TOP_CITIES) -> DataFrame:
    """The cities with the most landed readings.

    Counts per key are exact: a grouped count is combined on the map side, so
    the shuffle carries one row per key and task, and the top rows are taken
    per partition before the final merge. Ties at the cut are broken by key.
    """
    counts = _landed_keys(spark, tables_dir).groupBy("city_key").agg(
        F.count(F.lit(1)).alias("approx_readings")
    )
    return counts.orderBy(F.col("approx_readings").desc(), F.col("city_key")).limit(top)
