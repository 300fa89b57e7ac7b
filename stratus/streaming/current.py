"""The current weather of every city, kept up to date while bronze files stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stratus import schemas as S
from stratus.functions.keys import city_key
from stratus.operators import silver
from stratus.session import written
from stratus.streaming.bronze import bronze_stream, finish

SHOWN = ["city", "country", "timestamp", "temp_celsius", "humidity", "pressure", "wind_speed", "description"]


def latest_stored(readings: DataFrame) -> DataFrame:
    """``city_key, stored``: the latest stored reading of each city; of equally late ones the smallest."""
    ties = [F.col(c).asc_nulls_last() for c in ("city", *S.SILVER_TIEBREAK)]
    order = Window.partitionBy("city_key").orderBy(F.desc("timestamp"), *ties)
    ranked = readings.withColumn("city_key", city_key("city", "country")).withColumn("_rank", F.row_number().over(order))
    return ranked.where("_rank = 1").select("city_key", F.struct(*SHOWN).alias("stored"))


def latest_landed(lines: DataFrame) -> DataFrame:
    """``city_key, landed``: the latest reading of each city among bronze lines, a batch or a stream of them.

    Of equally late readings the one in the file landed last counts, then the
    largest path and line number. That is a maximum, so neither the order nor the
    grouping of files matters, and a stream keeps one row of state for each city.
    """
    rows = silver.without_default(silver.flatten(lines, keep=("path", "line_no", "landed_at")))
    latest = F.max(F.struct("timestamp", "landed_at", "path", "line_no", F.struct(*SHOWN).alias("shown")))
    return rows.groupBy(city_key("city", "country").alias("city_key")).agg(latest.alias("latest")).select("city_key", F.col("latest.shown").alias("landed"))


def _conditions(landed: DataFrame, stored: DataFrame) -> DataFrame:
    both = landed.join(stored, "city_key", "full")
    current = F.when(F.col("landed.timestamp") >= F.col("stored.timestamp"), F.col("landed")).otherwise(F.coalesce("stored", "landed"))
    return both.select("city_key", current.alias("now")).select("city_key", *[f"now.{c}" for c in SHOWN])


def _versions(spark: SparkSession, out: str) -> list[int]:
    """Numbers of the versions of the table that are written completely."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/version=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(status.getPath().getParent().getName().removeprefix("version=")) for status in found or [])


def read_current_conditions(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version of the table; it can be read at any time while the stream runs."""
    return spark.read.parquet(f"{out}/version={_versions(spark, out)[-1]}")


def stream_current_conditions(
    spark: SparkSession, stored: DataFrame, bronze_root: str, out: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Take in every bronze file not yet committed and keep the table under ``out`` current.

    ``stored`` are readings that count from the start. Each micro-batch writes a
    new version of the table, one row per city; a repeated batch writes the same
    version again. Versions of this run are removed once two newer ones exist.
    """
    earlier = written(latest_stored(stored), "latest-stored")
    done: list[int] = []

    def write(landed: DataFrame, version: int) -> None:
        _conditions(landed, earlier).write.mode("overwrite").parquet(f"{out}/version={version}")
        done.append(version)
        while len(done) > 2:
            old = spark._jvm.org.apache.hadoop.fs.Path(f"{out}/version={done.pop(0)}")
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    lines = latest_landed(bronze_stream(spark, bronze_root, files_per_batch))
    if not _versions(spark, out):
        write(spark.createDataFrame([], lines.schema), 0)
    writer = lines.writeStream.outputMode("complete").foreachBatch(lambda landed, batch_id: write(landed, batch_id + 1))
    return finish(spark, writer.option("checkpointLocation", checkpoint))
