"""Loading the input tables of a job and the frames most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas as S
from stratus.operators import silver
from stratus.session import use_utc
from stratus.sources.bronze import read_lines_table

BRONZE_LINES = "bronze_lines"
STORED_OBSERVATIONS = "stored_observations"
STORED_CITIES = "stored_cities"
STORED_DATES = "stored_dates"
GEO_POINTS = "geo_points"
FETCH_REPLIES = "fetch_replies"

UNKNOWN_CITY = "unknown_unknown"  # the key of default rows, which lie nowhere

_SCHEMAS = {
    STORED_OBSERVATIONS: S.SILVER,
    STORED_CITIES: S.CITY_DIM,
    STORED_DATES: S.DATE_DIM,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; stored lakehouse tables keep their declared column order."""
    use_utc(spark)
    df = spark.read.parquet(table_path(tables_dir, name))
    if name in _SCHEMAS:
        df = df.select(*[df[f.name].cast(f.dataType) for f in _SCHEMAS[name].fields])
    return df


def bronze_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_lines_table(spark, table_path(tables_dir, BRONZE_LINES))


def stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored silver table's readings: deduplicated, default rows removed."""
    return silver.stored_readings(read_table(spark, tables_dir, STORED_OBSERVATIONS))


def landed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated silver rows of all landed lines, the default row included."""
    return silver.silver_batch(bronze_lines(spark, tables_dir))


def landed_real_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated silver rows of all landed lines without the default row."""
    return silver.without_default(landed_readings(spark, tables_dir))
