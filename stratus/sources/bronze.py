"""The bronze area: landed JSON lines, one folder per ingest day.

Lines are handled as a frame of ``path, line_no, value, landed_at`` whatever
they come from: a raw JSON-lines folder (:func:`read_bronze_text`) or a table
of lines already indexed by file and line (:func:`read_lines_table`).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.session import written

DAY_FOLDER = "ingest_date={day}/"


def day_prefix(day: _dt.date | str) -> str:
    """Relative folder of one ingest day, ``ingest_date=YYYY-MM-DD/``."""
    return DAY_FOLDER.format(day=_dt.date.fromisoformat(str(day)).isoformat())


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table of bronze lines (``path, line_no, value, landed_at``)."""
    return spark.read.parquet(path).select(*[f.name for f in S.BRONZE_LINES.fields])


def select_day(lines: DataFrame, day: _dt.date | str) -> DataFrame:
    """Lines of one ingest day's folder; the prefix test is pushed to the scan."""
    return lines.where(F.col("path").startswith(day_prefix(day)))


def split_files(files: DataFrame, root: str) -> DataFrame:
    """Lines of whole-file text rows (``value``, ``file_path``, ``landed_at``).

    Line numbers start at 1; a final newline does not start another line, and
    blank lines are kept as ``''``. ``path`` is relative to ``root``.
    """
    text = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        _relative(F.col("file_path"), root).alias("path"),
        F.posexplode(F.split(text, "\n")).alias("pos", "line"),
        "landed_at",
    ).select(
        "path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.col("line").alias("value"),
        "landed_at",
    )


def _relative(file_path: Column, root: str) -> Column:
    return F.regexp_replace(file_path, r"^.*?" + _escape_root(root.rstrip("/") + "/"), "")


def _escape_root(root: str) -> str:
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in bare.lstrip("/"))


def with_file(lines: DataFrame) -> DataFrame:
    """Lines of a text scan with their file, the start of the split they were read in, and the file's time."""
    return lines.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def numbered(scanned: DataFrame, root: str) -> DataFrame:
    """Bronze lines of a :func:`with_file` frame, numbered from 1 within their file; further columns are kept.

    A large file is read in splits by several tasks. A first pass counts the
    lines of every split, one row each; the second adds what comes before it to
    the place of a line in its own split.
    """
    placed = scanned.withColumn("_id", F.monotonically_increasing_id())
    splits = placed.groupBy("file_path", "block_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_lines"))
    in_file = Window.partitionBy("file_path").orderBy("block_start")
    before = written(splits.withColumn("_before", F.sum("_lines").over(in_file) - F.col("_lines")).drop("_lines"), "file-splits")
    return placed.join(before, ["file_path", "block_start"]).select(
        _relative(F.col("file_path"), root).alias("path"),
        (F.col("_before") + F.col("_id") - F.col("_first") + 1).cast("int").alias("line_no"),
        *[c for c in scanned.columns if c not in ("file_path", "block_start")],
    )


def read_bronze_text(spark: SparkSession, root: str, day: _dt.date | str | None = None) -> DataFrame:
    """Lines of the JSON-lines files under a bronze root, or of one day's folder.

    Files of any size are read in splits. A day without a folder gives an empty frame.
    """
    location = root.rstrip("/") + ("/" + day_prefix(day) if day is not None else "")
    try:
        lines = spark.read.text(location, lineSep="\n")
    except AnalysisException as error:  # a day that has no folder yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], S.BRONZE_LINES)
    return numbered(with_file(lines), root)


def read_day_folders(spark: SparkSession, archive: str, day: _dt.date | str | None = None) -> DataFrame:
    """``ingest_date, value`` of every line of an archive with ``YYYY/MM/DD/*.json`` files, or of one of its days."""
    folder = "*/*/*" if day is None else f"{_dt.date.fromisoformat(str(day)):%Y/%m/%d}"
    # Folders are listed as such: a pattern for files would make each file a root that Spark lists in a task of its own.
    lines = spark.read.option("pathGlobFilter", "*.json").text(f"{archive.rstrip('/')}/{folder}", lineSep="\n")
    parts = F.regexp_extract(F.col("_metadata.file_path"), r"(\d{4}/\d{2}/\d{2})/[^/]*$", 1)
    return lines.where(parts != "").select(F.to_date(parts, "yyyy/MM/dd").alias("ingest_date"), "value")


def import_day_folders(spark: SparkSession, archive: str, root: str) -> DataFrame:
    """Take the days of an archive (see :func:`read_day_folders`) into the bronze area ``root``.

    Days that the area already holds are left as they are, so importing again
    changes nothing. Returns ``ingest_date, archived, landed``: the lines of each
    archived day in both places.
    """
    archived = read_day_folders(spark, archive)
    try:
        archived_new = archived.join(read_landed(spark, root).select("ingest_date").distinct(), "ingest_date", "left_anti")
    except AnalysisException as error:  # an area without any day yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        archived_new = archived
    land_documents(archived_new.withColumnRenamed("value", "document"), root)
    count = lambda lines, name: lines.groupBy("ingest_date").agg(F.count("*").alias(name))
    return count(archived, "archived").join(count(read_landed(spark, root), "landed"), "ingest_date", "left")


LANDING_FILE_ROWS = 50_000


def land_documents(documents: DataFrame, root: str) -> None:
    """Append documents (``ingest_date, document``) as JSON lines under ``root``.

    One folder ``ingest_date=YYYY-MM-DD`` per landing day, many documents per
    file and at most :data:`LANDING_FILE_ROWS` per file. A document is one
    line: its JSON text has no raw line break. Landing comes before any
    transformation, so every field of a document is kept.
    """
    (
        documents.select("ingest_date", "document")
        .hint("rebalance", "ingest_date")
        .write.mode("append")
        .option("maxRecordsPerFile", LANDING_FILE_ROWS)
        .partitionBy("ingest_date")
        .text(root)
    )


def land_new_documents(documents: DataFrame, root: str) -> None:
    """:func:`land_documents` without those that their day's folder already holds, stamp included."""
    try:
        held = read_landed(documents.sparkSession, root).withColumnRenamed("value", "document")
        documents = documents.join(held, ["ingest_date", "document"], "left_anti")
    except AnalysisException as error:  # nothing has landed yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    land_documents(documents, root)


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """``ingest_date, value`` of every line under a bronze root written by :func:`land_documents`."""
    lines = spark.read.option("basePath", root).text(root, lineSep="\n")
    return lines.select(F.col("ingest_date").cast("date").alias("ingest_date"), "value")
