"""Analyst reports over deduplicated readings (silver rows without the default row).

Every report groups by ``city_key`` (so spellings sharing a key are one city)
and dates from ``obs_date``. Means are arithmetic means over non-null values;
per-city windows partition by city and so spread over the cluster with the
number of cities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.calendar import date_key, day_name, day_of_week
from stratus.functions.keys import city_key


def keyed(readings: DataFrame) -> DataFrame:
    """Readings with ``city_key`` and ``date_key`` added."""
    return readings.withColumn("city_key", city_key("city", "country")).withColumn(
        "date_key", date_key(F.col("obs_date"))
    )


def _temp_mean(name: str = "avg_temp_celsius"):
    return F.avg("temp_celsius").alias(name)


def monthly_city_climate(readings: DataFrame) -> DataFrame:
    return (
        keyed(readings)
        .groupBy(
            "city_key",
            F.year("obs_date").cast("long").alias("year"),
            F.month("obs_date").cast("long").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("readings"),
            _temp_mean(),
            F.min("temp_celsius").alias("min_temp_celsius"),
            F.max("temp_celsius").alias("max_temp_celsius"),
            F.avg("humidity").alias("avg_humidity"),
            F.avg("wind_speed").alias("avg_wind_speed"),
        )
    )


def country_daily_summary(readings: DataFrame) -> DataFrame:
    return (
        keyed(readings)
        .groupBy("country", "obs_date")
        .agg(
            F.count_distinct("city_key").alias("cities"),
            F.count(F.lit(1)).alias("readings"),
            _temp_mean(),
        )
    )


def daily_city_temperature(readings: DataFrame) -> DataFrame:
    """Mean temperature per (date_key, city_key)."""
    return keyed(readings).groupBy("date_key", "city_key").agg(_temp_mean())


def hottest_city_per_day(readings: DataFrame) -> DataFrame:
    """Per day, every city whose daily mean equals the day's highest mean.

    Means within a billionth of the highest count as tied: partial sums may meet
    in any order, which changes the last bits of a mean.
    """
    daily = daily_city_temperature(readings).where(F.col("avg_temp_celsius").isNotNull())
    top = daily.withColumn("_top", F.max("avg_temp_celsius").over(Window.partitionBy("date_key")))
    return top.where(F.col("_top") - F.col("avg_temp_celsius") <= F.abs("_top") * 1e-9).select(
        "date_key", "city_key", "avg_temp_celsius"
    )


def windiest_days(readings: DataFrame, top: int = 10) -> DataFrame:
    """Per city, its ``top`` windiest days by daily mean wind; means equal to nine decimals tie, the earlier date first."""
    daily = (
        keyed(readings)
        .groupBy("city_key", "date_key")
        .agg(F.avg("wind_speed").alias("avg_wind_speed"))
        .where(F.col("avg_wind_speed").isNotNull())
    )
    w = Window.partitionBy("city_key").orderBy(F.round("avg_wind_speed", 9).desc(), F.col("date_key"))
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city_key", "date_key", "avg_wind_speed", F.col("rank").cast("int"))
    )


def weekday_profile(readings: DataFrame) -> DataFrame:
    return (
        keyed(readings)
        .groupBy(
            "city_key",
            day_of_week(F.col("obs_date")).alias("day_of_week"),
            day_name(F.col("obs_date")).alias("day_name"),
        )
        .agg(F.count(F.lit(1)).alias("readings"), _temp_mean())
    )


def quarterly_country_rollup(readings: DataFrame) -> DataFrame:
    """Readings and mean temperature per (country, year, quarter), per country and overall.

    One grouping-sets aggregation; ``grouping_id`` tells a null country group
    from a subtotal row.
    """
    rows = readings.select(
        "country",
        F.year("obs_date").cast("long").alias("year"),
        F.quarter("obs_date").cast("long").alias("quarter"),
        "temp_celsius",
    )
    agg = rows.groupingSets(
        [["country", "year", "quarter"], ["country"], []], "country", "year", "quarter"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("readings"),
        _temp_mean(),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("country_quarter"))
        .when(F.col("_gid") == 3, F.lit("country"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        level.alias("level"), "country", "year", "quarter", "readings", "avg_temp_celsius"
    )


def daily_temperature_range(readings: DataFrame) -> DataFrame:
    return (
        keyed(readings)
        .groupBy("date_key", "city_key")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.min("temp_celsius").alias("min_temp_celsius"),
            F.max("temp_celsius").alias("max_temp_celsius"),
        )
        .withColumn("range_celsius", F.col("max_temp_celsius") - F.col("min_temp_celsius"))
    )


def temperature_anomalies(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population deviations from their city-month mean.

    The group statistics are one aggregation joined back on the group key,
    rather than a window holding each city-month in one task.
    """
    rows = keyed(readings).where(F.col("temp_celsius").isNotNull())
    # readings without a date form a group of their own
    rows = rows.withColumn("_month", F.coalesce(F.year("obs_date") * 12 + F.month("obs_date"), F.lit(-1)))
    group = ["city_key", "_month"]
    stats = rows.groupBy(*group).agg(
        _temp_mean("group_mean"),
        F.stddev_pop("temp_celsius").alias("_sd"),
    )
    z = (F.col("temp_celsius") - F.col("group_mean")) / F.col("_sd")
    return (
        rows.join(stats, group)
        .where((F.col("_sd") > 0) & (F.abs(z) > threshold))
        .select("city", "timestamp", "city_key", "temp_celsius", "group_mean", z.alias("z"))
    )


def day_over_day_change(readings: DataFrame) -> DataFrame:
    daily = keyed(readings).groupBy("city_key", "date_key").agg(_temp_mean())
    # A day without a date has no earlier day and is no earlier day of another.
    w = Window.partitionBy("city_key", F.col("date_key").isNull()).orderBy("date_key")
    return daily.select(
        "city_key",
        "date_key",
        "avg_temp_celsius",
        F.lag("date_key").over(w).alias("prev_date_key"),
        F.lag("avg_temp_celsius").over(w).alias("prev_avg"),
    ).withColumn("change", F.col("avg_temp_celsius") - F.col("prev_avg"))


def rolling_7day_average(readings: DataFrame, days: int = 7) -> DataFrame:
    """Mean of a city's daily means over the calendar window ``obs_date - (days-1) .. obs_date``.

    A range frame over the day number: missing days shrink the window, they are
    not filled.
    """
    daily = keyed(readings).groupBy("city_key", "obs_date", "date_key").agg(_temp_mean())
    day_no = F.unix_date("obs_date").cast("long")
    w = Window.partitionBy("city_key").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily.select(
        "city_key",
        "date_key",
        F.count("avg_temp_celsius").over(w).alias("days_in_window"),
        F.avg("avg_temp_celsius").over(w).alias("rolling_avg"),
    )


def observation_gaps(readings: DataFrame) -> DataFrame:
    """Runs of calendar days without a reading between a city's first and last day."""
    days = keyed(readings).select("city_key", "obs_date").where(F.col("obs_date").isNotNull()).distinct()
    w = Window.partitionBy("city_key").orderBy("obs_date")
    nxt = days.withColumn("_next", F.lead("obs_date").over(w))
    gaps = nxt.where(F.datediff("_next", "obs_date") > 1)
    return gaps.select(
        "city_key",
        F.date_add("obs_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "obs_date") - 1).cast("int").alias("days"),
    )


def city_key_collisions(silver_rows: DataFrame) -> DataFrame:
    """City keys reached by two or more distinct (city, country) pairs."""
    pairs = silver_rows.select("city", "country").distinct()
    return (
        pairs.withColumn("city_key", city_key("city", "country"))
        .groupBy("city_key")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.array_sort(F.collect_set("city")).alias("examples"),
        )
        .where(F.col("spellings") >= 2)
    )


def orphan_facts(readings: DataFrame, city_dim: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Fact keys of the readings missing from the city or the date dimension."""
    facts = keyed(readings).select("date_key", "city_key").distinct()
    cities = city_dim.select("city_key").distinct().withColumn("_city", F.lit(True))
    dates = date_dim.select("date_key").distinct().withColumn("_date", F.lit(True))
    checked = facts.join(cities, "city_key", "left").join(dates, "date_key", "left")
    return checked.select(
        "date_key",
        "city_key",
        F.col("_city").isNull().alias("missing_city"),
        F.col("_date").isNull().alias("missing_date"),
    ).where(F.col("missing_city") | F.col("missing_date"))


def duplicate_keys(dim: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys held by two or more rows, with the number of distinct whole rows."""
    whole = F.struct(*[F.struct(F.col(c).isNull(), F.col(c)) for c in dim.columns])
    return (
        dim.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(whole).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).cast("string").alias("key_value"),
            "rows",
            "distinct_rows",
        )
    )


def heat_waves(days: DataFrame, share: int = 10, least: int = 3) -> DataFrame:
    """Runs of ``least`` or more consecutive days that were hot for the city.

    ``days`` has ``city_key, date, temp``, each date once per city and never null. A day
    is hot when all but one in ``share`` of the city's days were cooler. Temperatures
    within 1e-9 of each other, relatively, count as equal: they start no new place in
    the order. A city has one row for each day at most, so its windows stay small.
    """
    by_temp = Window.partitionBy("city_key").orderBy("temp")
    step = F.col("temp") - F.lag("temp").over(by_temp)
    warmer = F.coalesce(step > 1e-9 * F.greatest(F.abs("temp"), F.abs(F.col("temp") - step)), F.lit(True))
    placed = days.select("*", F.when(warmer, F.row_number().over(by_temp) - 1).alias("_place"), F.count("*").over(Window.partitionBy("city_key")).alias("_days"))
    cooler = F.max("_place").over(by_temp.rowsBetween(Window.unboundedPreceding, 0))
    hot = placed.withColumn("_cooler", cooler).where(F.col("_cooler") * share >= F.col("_days") * (share - 1))
    run = F.date_sub("date", F.row_number().over(Window.partitionBy("city_key").orderBy("date")))
    return hot.withColumn("_run", run).groupBy("city_key", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"),
        F.avg("temp").alias("avg_temp_celsius"), F.max("temp").alias("max_temp_celsius"),
    ).where(F.col("days") >= least).drop("_run")
