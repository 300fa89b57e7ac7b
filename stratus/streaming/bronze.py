"""Structured Streaming over the bronze area and the incremental loads built on it.

The bronze area is read with Spark's file stream source: every JSON-lines file
is taken once, oldest modification time first. A micro-batch takes files up to a
total size, however small they are, so that its fixed cost is paid per gigabyte,
not per file. Progress lives in a checkpoint folder, so a stopped load restarts with the files not yet committed,
and a micro-batch interrupted before its commit is run again. Every sink below
is keyed (readings by city and timestamp, rejects by file and line, fact rows by
date partition), so running a batch again adds nothing.

No event-time watermark is used by the loads: a file landing weeks after its
readings still changes their day.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stratus import schemas as S
from stratus.operators import gold, silver
from stratus.operators.documents import inspect_lines
from stratus.plans import daily
from stratus.session import list_in_shares
from stratus.sources import tables as TB
from stratus.sources.bronze import numbered, split_files, with_file

BYTES_PER_BATCH = 2**30
FILE_SCHEMA = "path string not null, modificationTime timestamp not null, length bigint not null, content binary"
PARTITIONS = "spark.sql.shuffle.partitions"
OPEN_COST, LEAST_TASKS = "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum"
OPEN_COST_BYTES = 2**16  # what is read and parsed in the time that opening a file takes


def _files(spark: SparkSession, root: str, files_per_batch: int | None, whole: bool) -> DataFrame:
    """A stream of the text files under ``root``, oldest first: a row for each line, or one with the ``content`` of the file.

    A micro-batch takes :data:`BYTES_PER_BATCH`, or as many files as ``files_per_batch`` says.
    """
    list_in_shares(spark)
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    stream = spark.readStream
    # Whole files are read as bytes: the text reader sets up a Hadoop task for each, which takes longer than reading a small one.
    stream = stream.format("binaryFile").schema(FILE_SCHEMA) if whole else stream.format("text").option("lineSep", "\n")
    return (
        stream
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .option(*limit)
        .option("maxCachedFiles", 2**31 - 1)  # a run holds the names of its files anyway; with fewer, later micro-batches are cut short
        .option("maxFileAge", "36500d")
        .load(root)
    )


def finish(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Run a stream until no file is left, with at most two shuffle partitions for each core.

    A micro-batch is limited in size, so more partitions would only make its tasks
    small, and a stream that keeps state writes files for every partition each time.
    A restarted stream keeps the number that its checkpoint names. Small files are
    dealt to tasks by what opening them costs here, where parsing takes most of the time.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {PARTITIONS: min(int(spark.conf.get(PARTITIONS)), 2 * cores), OPEN_COST: OPEN_COST_BYTES, LEAST_TASKS: 4 * cores}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()  # files are dealt out by the session's settings at that time
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return query


def bronze_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of bronze lines (``path, line_no, value, landed_at``) under ``root``.

    ``landed_at`` is the file's modification time; ``path`` is relative to ``root``.
    Each file is one value until it is cut into lines, which suits files of the size
    that landing writes; the loads below also take larger ones.
    """
    files = _files(spark, root, files_per_batch, whole=True)
    files = files.select(
        F.col("content").cast("string").alias("value"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    return split_files(files, root)


def _run(spark: SparkSession, root: str, files_per_batch: int | None, checkpoint: str, handle: Callable[[DataFrame], None]) -> StreamingQuery:
    """Run ``handle`` on the lines of every micro-batch until no file is left; files are read in splits.

    Lines come as :func:`with_file` gives them: numbering them takes a pass of its own, which not every load needs.
    """
    lines = with_file(_files(spark, root, files_per_batch, whole=False))
    return finish(spark, lines.writeStream.foreachBatch(lambda batch, _: handle(batch)).option("checkpointLocation", checkpoint))


def incremental_load(
    spark: SparkSession, lake: TB.Lakehouse, bronze_root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Load every bronze file not yet committed, each micro-batch as the idempotent daily load."""

    def handle(batch: DataFrame) -> None:
        daily.load_lines(spark, lake, numbered(batch, bronze_root))

    return _run(spark, bronze_root, files_per_batch, checkpoint, handle)


def stream_silver(
    spark: SparkSession, lake: TB.Lakehouse, bronze_root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's new readings to silver; stored readings win."""

    def handle(batch: DataFrame) -> None:
        rows = silver.silver_batch(batch.select("value")).persist()
        try:
            TB.append(silver.new_readings(rows, TB.read(spark, lake, TB.SILVER)), lake, TB.SILVER)
        finally:
            rows.unpersist()

    TB.create_tables(spark, lake)
    return _run(spark, bronze_root, files_per_batch, checkpoint, handle)


def stream_rejects(
    spark: SparkSession, lake: TB.Lakehouse, bronze_root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each micro-batch's rejected lines, each (path, line_no) once."""

    def handle(batch: DataFrame) -> None:
        # Files are read and parsed once; lines are then counted without their text, which only rejects keep.
        inspected = inspect_lines(batch.select("value", "file_path", "block_start"))
        rejected = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
        inspected = inspected.select("file_path", "block_start", "reason", rejected).persist()
        try:
            rejects = silver.rejects(numbered(inspected, bronze_root))
            TB.append(daily.new_of_days(rejects, TB.read(spark, lake, TB.REJECTS)), lake, TB.REJECTS)
        finally:
            inspected.unpersist()

    TB.create_tables(spark, lake)
    return _run(spark, bronze_root, files_per_batch, checkpoint, handle)


DAILY = "daily_counts"


def stream_daily_averages(
    spark: SparkSession, lake: TB.Lakehouse, bronze_root: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep per-city daily averages, with reading counts, current as files land.

    Each micro-batch appends its new readings (first landed wins) to silver and
    rewrites the daily rows of exactly the dates it touched, from all readings
    of those dates: a late file of any age updates its day.
    """

    def handle(batch: DataFrame) -> None:
        rows = silver.without_default(silver.silver_batch(batch.select("value")))
        rows = rows.persist()
        try:
            TB.append(silver.new_readings(rows, TB.read(spark, lake, TB.SILVER)), lake, TB.SILVER)
            readings = silver.stored_readings(
                silver.rows_of_dates(TB.read(spark, lake, TB.SILVER), silver.touched_dates(rows))
            )
            (
                gold.daily_averages(readings, with_readings=True)
                .hint("rebalance", "date_key")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date_key")
                .parquet(lake.path(DAILY))
            )
        finally:
            rows.unpersist()

    TB.create_tables(spark, lake)
    return _run(spark, bronze_root, files_per_batch, checkpoint, handle)


def read_daily_counts(spark: SparkSession, lake: TB.Lakehouse) -> DataFrame:
    """The table kept by :func:`stream_daily_averages`."""
    fields = [f for f in S.FACT.fields]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in fields]
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in fields[1:2]]
        + ["readings bigint"]
        + [f"{f.name} {f.dataType.simpleString()}" for f in fields[2:]]
        + ["date_key bigint"]
    )
    try:
        daily_rows = spark.read.schema(schema).parquet(lake.path(DAILY))
    except Exception as err:  # no batch has written yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        daily_rows = spark.createDataFrame([], schema)
    return daily_rows.select(*cols[:2], F.col("readings"), *cols[2:])


def hourly_city_counts(lines: DataFrame, delay: str = "2 hours") -> DataFrame:
    """Readings per city and event-time hour of a bronze line stream.

    Accepted non-default readings are counted once per (city, timestamp) while
    the watermark still holds them; an hour is emitted once the watermark,
    ``delay`` behind the latest reading seen, has passed its end. Readings
    arriving after their hour closed are not counted: this is a live view, the
    daily loads above are the record.
    """
    rows = silver.without_default(silver.flatten(lines.select("path", "line_no", "value"), keep=()))
    rows = rows.select("city", "timestamp").where(F.col("timestamp").isNotNull())
    watermarked = rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["city", "timestamp"])
    counts = watermarked.groupBy(F.window("timestamp", "1 hour").alias("hour"), "city").agg(
        F.count(F.lit(1)).alias("readings")
    )
    return counts.select(
        F.col("hour.start").alias("hour_start"), F.col("hour.end").alias("hour_end"), "city", "readings"
    )


def stream_hourly_city_counts(
    spark: SparkSession, bronze_root: str, out: str, checkpoint: str,
    files_per_batch: int | None = None, delay: str = "2 hours",
) -> StreamingQuery:
    """Append closed hours of :func:`hourly_city_counts` to a Parquet folder."""
    counts = hourly_city_counts(bronze_stream(spark, bronze_root, files_per_batch), delay)
    return finish(spark, counts.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint))


def late_readings(lines: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Accepted readings whose line landed more than ``lateness`` after the observation.

    Works on a batch of lines or on :func:`bronze_stream`; needs no state, since
    each line is judged by its own timestamp and landing time. Default rows and
    readings without a timestamp carry no observation time and are left out.
    ``hours_late`` is the delay from observation to landing.
    """
    rows = silver.without_default(
        silver.flatten(lines.select("path", "line_no", "value", "landed_at"), keep=("path", "line_no", "landed_at"))
    )
    late = rows.where(
        F.col("timestamp").isNotNull()
        & (F.col("landed_at") > F.col("timestamp") + F.expr(f"INTERVAL {lateness}"))
    )
    seconds = F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("timestamp"))
    return late.select(
        "path", "line_no", "city", "country", "timestamp", "obs_date", "landed_at",
        (seconds / F.lit(3_600_000_000.0)).alias("hours_late"),
    )


def stream_late_alerts(
    spark: SparkSession, bronze_root: str, out: str, checkpoint: str,
    files_per_batch: int | None = None, lateness: str = "1 day",
) -> StreamingQuery:
    """Append :func:`late_readings` of every newly landed file to a Parquet folder.

    The file sink commits each micro-batch with the checkpoint, so a restarted
    stream neither repeats nor skips an alert.
    """
    alerts = late_readings(bronze_stream(spark, bronze_root, files_per_batch), lateness)
    return finish(spark, alerts.writeStream.format("parquet").outputMode("append").option("path", out).option("checkpointLocation", checkpoint))
