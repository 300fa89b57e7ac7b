"""Changes to stored readings: values sent again, and landing days taken back.

Both replace or remove silver rows in one way, :func:`rewrite_readings`: only the
date partitions that hold a changed reading are written again, followed by the
fact partitions of the same dates.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions.calendar import date_key
from stratus.functions.keys import city_key
from stratus.operators import gold, silver
from stratus.operators.documents import inspect_lines
from stratus.operators.relational import keep_smallest
from stratus.plans.daily import add_cities, add_dates, averages_of_dates
from stratus.session import written
from stratus.sources import tables as TB
from stratus.sources.bronze import select_day

VALUES = [c for c in S.SILVER_COLUMNS if c not in silver.READING_KEY]


def rewrite_readings(spark: SparkSession, lake: TB.Lakehouse, gone: DataFrame, rows: DataFrame) -> DataFrame:
    """Remove the readings ``gone`` (city, timestamp) from silver, add ``rows`` and bring the fact up to date.

    Returns the dates whose partitions were written again. On these dates every
    reading is then stored once; default rows and rows without a timestamp stay as
    they are. Both frames are stored or cached, and reading them must not depend on the tables written here.
    """
    near = silver.rows_near(TB.read(spark, lake, TB.SILVER), gone, cached=True)
    touched = near.join(gone.select(*silver.READING_KEY), silver.READING_KEY, "left_semi").select("obs_date")
    dates = written(touched.unionByName(rows.select("obs_date")).distinct(), "changed-dates")
    stored = silver.rows_of_dates(TB.read(spark, lake, TB.SILVER), silver.listed(dates))
    kept = stored.join(gone.select(*silver.READING_KEY), silver.READING_KEY, "left_anti")
    TB.replace_partitions(silver.each_reading_once(kept).unionByName(rows.select(*S.SILVER_COLUMNS)), lake, TB.SILVER, dates)
    add_dates(spark, lake, rows)
    add_cities(spark, lake, rows)
    known = dates.where("obs_date IS NOT NULL")
    TB.replace_partitions(averages_of_dates(spark, lake, silver.listed(known)), lake, TB.FACT, known.select(date_key(F.col("obs_date"))))
    return dates


def merge_corrections(spark: SparkSession, lake: TB.Lakehouse, lines: DataFrame) -> DataFrame:
    """Bring silver up to date with ``lines``: of each reading, the document landed last gives the values.

    Returns the readings that were ``inserted`` or ``updated``, with their new
    values. Merging the same lines again changes nothing.
    """
    TB.create_tables(spark, lake)
    rows = silver.without_default(silver.flatten(lines, keep=("path", "line_no", "landed_at")))
    last = Window.partitionBy(*silver.READING_KEY).orderBy(F.desc("landed_at"), F.desc("path"), F.desc("line_no"))
    newest = written(rows.withColumn("_rank", F.row_number().over(last)).where("_rank = 1").select(*S.SILVER_COLUMNS), "newest-versions")

    old = silver.stored_readings(silver.rows_near(TB.read(spark, lake, TB.SILVER), newest))
    old = old.select(*silver.READING_KEY, F.struct(*VALUES).alias("_old"))
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_old.{c}")) for c in VALUES])
    action = F.when(F.col("_old").isNull(), "inserted").when(differs, "updated")
    changes = newest.join(old, silver.READING_KEY, "left").withColumn("action", action).where("action IS NOT NULL")
    changes = written(changes.select("city", "timestamp", "action", *VALUES), "merged-readings")
    rewrite_readings(spark, lake, changes, changes)
    return changes


def first_landed(lines: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """The readings of accepted lines as an incremental load keeps them: landed first wins, then the smallest row.

    Lines that are inspected already are not parsed again. With ``among``, only
    the readings (city, timestamp) of that frame are looked at.
    """
    return first_of_inspected(lines if "is_default" in lines.columns else inspect_lines(lines), among)


def first_of_inspected(inspected: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """:func:`first_landed` of lines that are inspected already."""
    rows = silver.without_default(silver.silver_rows(inspected, keep=("landed_at",)))
    if among is not None:
        rows = rows.join(among, silver.READING_KEY, "left_semi")
    return keep_smallest(rows, silver.READING_KEY, ["landed_at", *S.SILVER_TIEBREAK]).select(*S.SILVER_COLUMNS)


def withdraw_landing_day(spark: SparkSession, lake: TB.Lakehouse, lines: DataFrame, earlier: DataFrame, day: _dt.date | str) -> DataFrame:
    """Leave the lakehouse as if the files of one landing day had never come.

    ``lines`` are all landed lines, inspected or not; those of other days may carry a
    withdrawn reading too, which then keeps their values. ``earlier`` are stored readings
    that never came from ``lines`` and so stay. The day's rejects and defaulted
    documents go as well.

    Returns the daily averages that changed, one row per ``date_key, city_key``,
    with the number of readings and the mean temperature before and after.
    """
    own = first_landed(select_day(lines, day)).select(*silver.READING_KEY)
    doubtful = written(own.join(earlier.select(*silver.READING_KEY), silver.READING_KEY, "left_anti"), "doubtful-readings")
    others = lines.where(~F.col("path").startswith(f"ingest_date={_dt.date.fromisoformat(str(day))}/"))
    carried = written(first_landed(others, among=doubtful), "carried-elsewhere")

    # Readings are picked by key before their copies are compared, so that few rows of silver are shuffled.
    stored = TB.read(spark, lake, TB.SILVER)
    lost = written(silver.stored_readings(stored.join(doubtful, silver.READING_KEY, "left_semi")), "withdrawn-readings")
    changed = written(lost.exceptAll(carried).unionByName(carried.exceptAll(lost)), "changed-readings")
    dates = silver.listed(silver.touched_dates(changed))
    there = written(silver.rows_of_dates(stored, dates).select(*silver.READING_KEY).toDF("_city", "_timestamp"), "readings-of-dates")
    same_reading = F.col("city").eqNullSafe(F.col("_city")) & (F.col("timestamp") == F.col("_timestamp"))
    readings = silver.rows_of_dates(silver.stored_readings(stored.join(there, same_reading, "left_semi")), dates)
    before = written(_grouped(readings, changed, "before"), "before")
    rewrite_readings(spark, lake, changed, carried.join(changed.select(*silver.READING_KEY), silver.READING_KEY, "left_semi"))
    landed = spark.createDataFrame([(_dt.date.fromisoformat(str(day)),)], "ingest_date date")
    for table in (TB.REJECTS, TB.DEFAULTED):
        TB.replace_partitions(TB.read(spark, lake, table).limit(0), lake, table, landed)

    left = silver.stored_readings(silver.rows_of_dates(TB.read(spark, lake, TB.SILVER), dates))
    both = before.join(_grouped(left, changed, "after"), ["date_key", "city_key"], "full")
    count = lambda when: F.coalesce(f"readings_{when}", F.lit(0)).alias(f"readings_{when}")
    return both.select("date_key", "city_key", count("before"), count("after"), "avg_temp_celsius_before", "avg_temp_celsius_after")


def _grouped(readings: DataFrame, changed: DataFrame, when: str) -> DataFrame:
    """Readings and mean temperature of the date and city groups that hold a changed reading."""
    keys = [date_key(F.col("obs_date")).alias("date_key"), city_key("city", "country").alias("city_key")]
    of_changed = changed.select(*keys).distinct()
    averages = gold.daily_averages(readings, with_readings=True).join(of_changed, ["date_key", "city_key"], "left_semi")
    return averages.select("date_key", "city_key", F.col("readings").alias(f"readings_{when}"), F.col("avg_temp_celsius").alias(f"avg_temp_celsius_{when}"))
