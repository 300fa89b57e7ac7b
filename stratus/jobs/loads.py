"""Jobs that write lakehouse tables: sinks, daily loads, backfills, repairs and rebuilds.

Each job works on the lakehouse that it is given. Without one it starts a new one
in the cluster's shared checkpoint location, in which the stored tables of
``tables_dir`` (silver, date and city dimensions) are read in place, not copied,
while fact and rejects start empty. Jobs return what they read back, so a result
survives the loss of any executor and never depends on a table that changed since.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.jobs import common as C
from stratus.jobs import reports
from stratus.operators import gold, silver
from stratus.operators.relational import keep_new
from stratus.plans import corrections, daily, widening
from stratus.session import run_dir, written
from stratus.sources import tables as TB
from stratus.sources.bronze import select_day

DEFAULT_DAY = _dt.date(2026, 10, 1)
DEFAULT_WITHDRAWN = _dt.date(2026, 10, 5)
DEFAULT_BACKFILL = (_dt.date(2026, 10, 1), _dt.date(2026, 10, 7))
STAR_VIEW = "weather_star"


STORED = {TB.SILVER: C.STORED_OBSERVATIONS, TB.DATE_DIM: C.STORED_DATES, TB.CITY_DIM: C.STORED_CITIES}


def lakehouse(spark: SparkSession, tables_dir: str, name: str, tables: Iterable[str] = tuple(STORED)) -> TB.Lakehouse:
    """A new lakehouse that continues the stored ``tables``, which it reads in place; all others start empty."""
    lake = TB.Lakehouse(run_dir(spark, name), {t: C.table_path(tables_dir, STORED[t]) for t in tables})
    TB.create_tables(spark, lake)
    return lake


def seeded_lakehouse(spark: SparkSession, tables_dir: str, name: str, tables: Iterable[str] = tuple(STORED)) -> TB.Lakehouse:
    """A new lakehouse with copies of the stored ``tables``, so that their rows can be rewritten; all others start empty."""
    lake = TB.Lakehouse(run_dir(spark, name))
    TB.seed(spark, lake, {t: C.read_table(spark, tables_dir, STORED[t]) for t in tables})
    return lake


def day_lines(spark: SparkSession, tables_dir: str, day: _dt.date | str) -> DataFrame:
    """The lines of one ingest day's folder (the folder test reaches the scan)."""
    return select_day(C.bronze_lines(spark, tables_dir), day).select("path", "line_no", "value", "landed_at")


def silver_sink(spark: SparkSession, tables_dir: str, lake: TB.Lakehouse | None = None) -> DataFrame:
    """The readings of all landed lines that the silver table of ``lake`` gains.

    The stored row wins over a batch row of the same (city, timestamp). The new
    rows are staged in the shared folder first, so the returned frame is what
    was appended, not a re-evaluation against the grown table.
    """
    lake = lake or lakehouse(spark, tables_dir, "silver-sink", [TB.SILVER])
    TB.create_tables(spark, lake)
    batch = C.landed_readings(spark, tables_dir)
    added = silver.new_readings(batch, TB.read(spark, lake, TB.SILVER))
    staged = added.select(*S.SILVER_COLUMNS).checkpoint(eager=True)
    TB.append(staged, lake, TB.SILVER)
    return staged


def city_dim_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city dimension after appending the landed cities it lacked."""
    lake = lakehouse(spark, tables_dir, "city-dim-sink", [TB.CITY_DIM])
    cities = gold.city_dim_distinct(gold.city_dim_prepare(C.landed_readings(spark, tables_dir)))
    new = gold.new_cities(cities, TB.read(spark, lake, TB.CITY_DIM)).checkpoint(eager=True)
    TB.append(new, lake, TB.CITY_DIM)
    return TB.read(spark, lake, TB.CITY_DIM)


def date_dim_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension after appending the landed dates it lacked."""
    lake = lakehouse(spark, tables_dir, "date-dim-sink", [TB.DATE_DIM])
    dates = gold.date_dim_distinct(C.landed_readings(spark, tables_dir))
    new = keep_new(dates, TB.read(spark, lake, TB.DATE_DIM), ["date_key"]).checkpoint(eager=True)
    TB.append(new, lake, TB.DATE_DIM)
    return TB.read(spark, lake, TB.DATE_DIM)


def fact_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily averages written in three overlapping partition overwrites, read back.

    The first half of October's first fortnight, then every date, then a
    window across both: each write replaces exactly the ``date_key``
    partitions it carries, so the table ends equal to the daily averages.
    """
    lake = TB.Lakehouse(run_dir(spark, "fact-sink"))
    TB.create_tables(spark, lake)
    averages = gold.daily_averages(C.landed_real_readings(spark, tables_dir)).checkpoint(eager=True)
    key = F.col("date_key")
    TB.overwrite_partitions(averages.where(key.between(20261001, 20261015)), lake, TB.FACT)
    TB.overwrite_partitions(averages, lake, TB.FACT)
    TB.overwrite_partitions(averages.where(key.between(20261010, 20261020)), lake, TB.FACT)
    return TB.read(spark, lake, TB.FACT)


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily fact with its date and city attributes, registered as a SQL view.

    The dimensions are the stored ones plus the landed keys they lack, as the
    two dimension sinks leave them; both are small next to the fact, so the
    joins are planned as broadcasts when they fit under the broadcast threshold.
    """
    readings = C.landed_readings(spark, tables_dir)
    stored_dates = C.read_table(spark, tables_dir, C.STORED_DATES)
    stored_cities = C.read_table(spark, tables_dir, C.STORED_CITIES)
    dates = stored_dates.unionByName(
        keep_new(gold.date_dim_distinct(readings), stored_dates, ["date_key"])
    )
    batch_cities = gold.city_dim_distinct(gold.city_dim_prepare(readings))
    cities = stored_cities.unionByName(gold.new_cities(batch_cities, stored_cities))
    fact = gold.daily_averages(silver.without_default(readings))
    gold.star_view(fact, dates, cities).createOrReplaceTempView(STAR_VIEW)
    return spark.table(STAR_VIEW)


def daily_load(
    spark: SparkSession, tables_dir: str, day: _dt.date | str = DEFAULT_DAY, mode: str = daily.IDEMPOTENT, lake: TB.Lakehouse | None = None
) -> DataFrame:
    """Row counts of each table of ``lake`` before and after loading one ingest day."""
    lake = lake or lakehouse(spark, tables_dir, f"daily-load-{mode}")
    report = daily.load_lines(spark, lake, day_lines(spark, tables_dir, day), mode=mode, count=True)
    return daily.report_frame(spark, report)


def daily_load_append(spark: SparkSession, tables_dir: str, day: _dt.date | str = DEFAULT_DAY) -> DataFrame:
    """The daily load in append mode: batch rows and averages appended as they are."""
    return daily_load(spark, tables_dir, day, mode=daily.APPEND)


def rerun_day_idempotent(spark: SparkSession, tables_dir: str, day: _dt.date | str = DEFAULT_DAY) -> DataFrame:
    """Row counts after a first and a second idempotent load of the same day."""
    lake = lakehouse(spark, tables_dir, "rerun-day")
    lines = day_lines(spark, tables_dir, day)
    first = daily.load_lines(spark, lake, lines, count=True)
    second = daily.load_lines(spark, lake, lines, count=True, before=first.after)
    rows = [(t, first.after[t], second.after[t]) for t in TB.REPORT_ORDER]
    return spark.createDataFrame(
        rows, "table_name string, rows_after_first bigint, rows_after_second bigint"
    )


def backfill_days(
    spark: SparkSession,
    tables_dir: str,
    first: _dt.date | str = DEFAULT_BACKFILL[0],
    last: _dt.date | str = DEFAULT_BACKFILL[1],
    lake: TB.Lakehouse | None = None,
) -> DataFrame:
    """Row counts of every table after each day of an ascending backfill.

    Each day is a complete idempotent load, committed before the next starts,
    so a backfill stopped part-way is resumed by running it again.
    """
    start, end = _dt.date.fromisoformat(str(first)), _dt.date.fromisoformat(str(last))
    lake = lake or lakehouse(spark, tables_dir, "backfill")
    lines = C.bronze_lines(spark, tables_dir).select("path", "line_no", "value")
    rows = []
    counts = None
    day = start
    while day <= end:
        report = daily.load_lines(spark, lake, select_day(lines, day), count=True, before=counts)
        counts = report.after
        rows.extend((day, t, report.after[t]) for t in TB.REPORT_ORDER)
        day += _dt.timedelta(days=1)
    return spark.createDataFrame(rows, "day date, table_name string, rows_after bigint")


def gold_rebuild_from_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rebuilt in full from the stored readings, with both dimensions."""
    lake = lakehouse(spark, tables_dir, "gold-rebuild", [TB.SILVER])
    daily.rebuild_gold(spark, lake)
    return TB.read(spark, lake, TB.FACT)


def city_dim_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored city dimension rewritten with one row per city_key."""
    lake = seeded_lakehouse(spark, tables_dir, "city-dim-repair", [TB.CITY_DIM])
    daily.repair_dimension(spark, lake, TB.CITY_DIM, "city_key")
    return TB.read(spark, lake, TB.CITY_DIM)


def date_dim_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored date dimension rewritten with one row per date_key."""
    lake = seeded_lakehouse(spark, tables_dir, "date-dim-repair", [TB.DATE_DIM])
    daily.repair_dimension(spark, lake, TB.DATE_DIM, "date_key")
    return TB.read(spark, lake, TB.DATE_DIM)


def merge_corrections(spark: SparkSession, tables_dir: str, lake: TB.Lakehouse | None = None) -> DataFrame:
    """The stored readings that documents landed later add or change, after merging them into silver.

    Without a lakehouse, the stored table is first imported with every reading once.
    """
    if lake is None:
        lake = TB.Lakehouse(run_dir(spark, "merge-corrections"))
        TB.seed(spark, lake, {TB.SILVER: silver.each_reading_once(C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS))})
    return corrections.merge_corrections(spark, lake, C.bronze_lines(spark, tables_dir))


def widen_silver(spark: SparkSession, tables_dir: str, lake: TB.Lakehouse | None = None) -> DataFrame:
    """Silver with rain, wind direction and more, for the stored readings and those landed since.

    Without a lakehouse, a new one is made from the stored table. The daily loads of
    a widened lakehouse fill the new columns too.
    """
    if lake is None:
        lake = TB.Lakehouse(run_dir(spark, "widen-silver"), details=True)
        stored = C.read_table(spark, tables_dir, C.STORED_OBSERVATIONS)
    else:
        TB.create_tables(spark, lake)
        stored = TB.read(spark, lake, TB.SILVER)
    return widening.widen_silver(spark, lake, stored, C.bronze_lines(spark, tables_dir))


def publish_catalog(spark: SparkSession, tables_dir: str, root: str | None = None, database: str = "weather") -> DataFrame:
    """The data dictionary of the silver and gold tables, after publishing them for SQL in ``database``.

    The tables are written under ``root``, by default a folder that lasts as long as
    the application; publishing there again replaces them.
    """
    lake = TB.Lakehouse(root or run_dir(spark, "catalog"))
    TB.create_tables(spark, lake)
    for table, stored in STORED.items():
        TB.replace(C.read_table(spark, tables_dir, stored), lake, table)
    readings = C.stored_readings(spark, tables_dir).where("obs_date IS NOT NULL")
    TB.replace(gold.daily_averages(readings), lake, TB.FACT)
    TB.register_catalog(spark, lake, database)
    return TB.data_dictionary(spark, database, [*STORED, TB.FACT])


def withdraw_landing_day(spark: SparkSession, tables_dir: str, day: _dt.date | str = DEFAULT_WITHDRAWN) -> DataFrame:
    """The daily averages that change when one landing day is taken back from a lakehouse that holds all days."""
    lake = seeded_lakehouse(spark, tables_dir, "withdraw-day", [TB.SILVER])
    lines = C.bronze_lines(spark, tables_dir)
    inspected = written(daily.inspected_once(lines, "landed_at"), "inspected-lines")  # parsed once for all tables
    landed = written(corrections.first_of_inspected(inspected), "landed-readings")
    TB.append(silver.new_readings(landed, TB.read(spark, lake, TB.SILVER), cached=True), lake, TB.SILVER)
    aside = written(daily.set_aside(inspected), "lines-set-aside")
    for table, rows in ((TB.REJECTS, silver.rejects(aside)), (TB.DEFAULTED, silver.defaulted(aside))):
        TB.append(daily.new_of_days(rows, TB.read(spark, lake, table)), lake, table)
    TB.overwrite_partitions(daily.averages_of_dates(spark, lake, silver.listed(silver.touched_dates(landed))), lake, TB.FACT)
    return corrections.withdraw_landing_day(spark, lake, inspected, C.stored_readings(spark, tables_dir), day)


# Reference SQL (DuckDB dialect) of the repaired dimensions and the rebuilt fact.
CITY_DIM_REPAIR_SQL = """
SELECT city_key, city_name, country, latitude, longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY city_name ASC NULLS LAST,
    country ASC NULLS LAST, latitude ASC NULLS LAST, longitude ASC NULLS LAST) AS rn
  FROM stored_cities) WHERE rn = 1
"""
DATE_DIM_REPAIR_SQL = "SELECT DISTINCT * FROM stored_dates"
GOLD_REBUILD_FROM_SILVER_SQL = reports.WITH_STORED_READINGS_SQL + """
SELECT date_key, city_key, avg(temp_celsius) AS avg_temp_celsius, avg(humidity) AS avg_humidity,
       avg(pressure) AS avg_pressure, avg(wind_speed) AS avg_wind_speed
FROM keyed WHERE obs_date IS NOT NULL GROUP BY 1, 2
"""
