"""The daily load: one set of bronze lines into silver, rejects, dimensions and fact.

Two modes:

* ``idempotent`` (default): silver, rejects and both dimensions gain only keys
  they do not hold yet; the fact partitions of the batch's dates are recomputed
  from the stored silver after the load and overwritten. Running a batch again
  changes nothing, and a rerun after a failure part-way repairs the tables,
  because dimensions and dates come from the whole batch.
* ``append``: plain appends. Every batch row and batch average is
  appended without looking at stored silver, fact or dates; only the city
  dimension is guarded against stored keys.

Silver is written first, then rejects, defaulted documents, dates and cities side
by side, then the fact, so that no fact row lacks its dimensions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions.stamps import ingest_date
from stratus.operators import gold, silver
from stratus.operators.documents import inspect_lines
from stratus.operators.relational import keep_new
from stratus.sources import tables as TB

LOG = logging.getLogger(__name__)

IDEMPOTENT = "idempotent"
APPEND = "append"


@dataclass
class LoadReport:
    """What a load set aside and, where asked for, the rows of each table before and after it."""

    rejects_by_reason: dict[str, int] = field(default_factory=dict)
    defaults_by_key: dict[str, int] = field(default_factory=dict)
    before: dict[str, int] = field(default_factory=dict)
    after: dict[str, int] = field(default_factory=dict)

    @property
    def default_rows(self) -> int:
        return sum(self.defaults_by_key.values())

    def rows(self) -> list[tuple[str, int, int, int]]:
        return [
            (t, self.before[t], self.after[t] - self.before[t], self.after[t])
            for t in TB.REPORT_ORDER
        ]


def counts_by(rows: DataFrame, column: str) -> dict[str, int]:
    """Rows per value of a column that has a handful of values."""
    return {row[0]: row[1] for row in rows.groupBy(column).count().collect()}


def side_by_side(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Results of steps that need nothing of each other. Most are too small to keep a cluster busy alone.

    All of them have ended when this returns or fails.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in started]


def count_tables(spark: SparkSession, lake: TB.Lakehouse) -> dict[str, int]:
    return {t: TB.count_rows(spark, lake, t) for t in TB.REPORT_ORDER}


def new_of_days(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows (keyed by file and line) that a table partitioned by ``ingest_date`` does not hold yet.

    Only the partitions of the rows' own landing days are read: their number is
    that of the days, so they are broadcast and prune the table at run time.
    """
    dated = rows.withColumn("ingest_date", ingest_date(F.col("path")))
    day = F.coalesce("ingest_date", F.lit(S.DEFAULT_DATE))  # a path outside any day folder has none
    days = F.broadcast(dated.select(day.alias("_day")).distinct())
    near = stored.join(days, day == F.col("_day"), "left_semi")
    return keep_new(dated, near, silver.LINE_KEY)


def inspected_once(lines: DataFrame, *keep: str) -> DataFrame:
    """Inspected lines, with the columns ``keep``, that keep their text only where a load stores or reads it again."""
    inspected = inspect_lines(lines.select("path", "line_no", "value", *keep))
    return inspected.withColumn("value", F.when(F.col("reason").isNotNull() | F.col("is_default"), F.col("value")))


def set_aside(inspected: DataFrame) -> DataFrame:
    """The inspected lines that were rejected or became the default row: few, and read several times."""
    return inspected.where(F.col("reason").isNotNull() | F.col("is_default"))


def load_lines(
    spark: SparkSession,
    lake: TB.Lakehouse,
    lines: DataFrame,
    mode: str = IDEMPOTENT,
    strict: bool = False,
    count: bool = False,
    before: dict[str, int] | None = None,
) -> LoadReport:
    """Load bronze lines (``path, line_no, value``) into the lakehouse.

    Every line is parsed once; all tables are derived from the narrow result.
    The report always tells how many lines were rejected or became the default
    row. With ``count`` it also has the row counts of every table, for which
    ``before`` may carry those that a previous load reported. Where silver has
    details, their documents are parsed once more.
    """
    if mode not in (IDEMPOTENT, APPEND):
        raise ValueError(f"unknown load mode {mode!r}")
    TB.create_tables(spark, lake)
    inspected = inspected_once(lines).persist(StorageLevel.MEMORY_AND_DISK)
    batch = silver.dedup_readings(silver.silver_rows(inspected)).persist(StorageLevel.MEMORY_AND_DISK)
    report = LoadReport()
    try:
        if strict:  # fails on the first reject, before any table has changed
            silver.rejects(inspected, strict=True).write.format("noop").mode("overwrite").save()
        if count:
            report.before = dict(before) if before else count_tables(spark, lake)

        # 1. silver
        new_rows = batch if mode == APPEND else silver.new_readings(batch, TB.read(spark, lake, TB.SILVER))
        TB.append(silver.with_details(new_rows, lines) if lake.details else new_rows, lake, TB.SILVER)

        # 2. rejects and defaulted documents, keyed by line so that a rerun adds none; dates and
        # cities of the whole batch, the default row included
        rejects, defaulted = silver.rejects(inspected), silver.defaulted(inspected)

        def add_lines(table: str, rows: DataFrame) -> None:
            TB.append(new_of_days(rows, TB.read(spark, lake, table)), lake, table)

        report.rejects_by_reason, report.defaults_by_key, *_ = side_by_side(
            spark,
            lambda: counts_by(rejects, "reason"),
            lambda: counts_by(defaulted, "missing_key"),
            lambda: add_lines(TB.REJECTS, rejects),
            lambda: add_lines(TB.DEFAULTED, defaulted),
            lambda: add_dates(spark, lake, batch, stored_too=mode == APPEND),
            lambda: add_cities(spark, lake, batch),
        )
        LOG.info("rejected lines: %s; default rows by missing key: %s", report.rejects_by_reason, report.defaults_by_key)

        # 3. fact
        real = silver.without_default(batch)
        if mode == APPEND:
            TB.append(gold.daily_averages(real), lake, TB.FACT)
        else:
            TB.overwrite_partitions(averages_of_dates(spark, lake, silver.touched_dates(real)), lake, TB.FACT)
    finally:
        batch.unpersist()
        inspected.unpersist()
    if count:
        report.after = count_tables(spark, lake)
    return report


def add_dates(spark: SparkSession, lake: TB.Lakehouse, readings: DataFrame, stored_too: bool = False) -> None:
    """Append the dates of ``readings`` that the date dimension lacks, or all of them where asked for."""
    dates = gold.date_dim_distinct(readings)
    TB.append(dates if stored_too else keep_new(dates, TB.read(spark, lake, TB.DATE_DIM), ["date_key"]), lake, TB.DATE_DIM)


def add_cities(spark: SparkSession, lake: TB.Lakehouse, readings: DataFrame) -> None:
    """Append the cities of ``readings`` that the city dimension lacks."""
    cities = gold.city_dim_distinct(gold.city_dim_prepare(readings))
    TB.append(gold.new_cities(cities, TB.read(spark, lake, TB.CITY_DIM)), lake, TB.CITY_DIM)


def averages_of_dates(spark: SparkSession, lake: TB.Lakehouse, dates: DataFrame | Sequence[str | None]) -> DataFrame:
    """Daily averages of the given dates (see :func:`silver.rows_of_dates`) over all readings that silver now holds for them."""
    return gold.daily_averages(silver.stored_readings(silver.rows_of_dates(TB.read(spark, lake, TB.SILVER), dates)))


def report_frame(spark: SparkSession, report: LoadReport) -> DataFrame:
    """The report as ``table_name, rows_before, rows_added, rows_after``."""
    return spark.createDataFrame(
        report.rows(),
        "table_name string, rows_before bigint, rows_added bigint, rows_after bigint",
    )


def rebuild_gold(spark: SparkSession, lake: TB.Lakehouse) -> None:
    """Replace the fact and both dimensions with ones derived from the whole silver table, which is only read.

    Readings are the stored silver's (deduplicated, default rows and rows
    without a date left out); the date and city dimensions are written before
    the fact. Rebuilding twice gives the same tables.
    """
    TB.create_tables(spark, lake)
    readings = silver.stored_readings(TB.read(spark, lake, TB.SILVER)).where(
        F.col("obs_date").isNotNull()
    )
    readings = readings.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        TB.replace(gold.date_dim_distinct(readings), lake, TB.DATE_DIM)
        TB.replace(gold.city_dim_distinct(gold.city_dim_prepare(readings)), lake, TB.CITY_DIM)
        TB.replace(gold.daily_averages(readings), lake, TB.FACT)
    finally:
        readings.unpersist()


def repair_dimension(spark: SparkSession, lake: TB.Lakehouse, table: str, key: str) -> int:
    """Rewrite a dimension with one row per key (the smallest); log and return the number of rows removed."""
    stored = TB.read(spark, lake, table)
    before = stored.count()
    TB.replace(gold.one_row_per_key(stored, key), lake, table)
    removed = before - TB.count_rows(spark, lake, table)
    LOG.info("%s: %d rows removed", table, removed)
    return removed
