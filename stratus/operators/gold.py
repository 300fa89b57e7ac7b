"""Silver to gold: the daily fact, the date and city dimensions and the star view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions.calendar import date_attributes, date_key
from stratus.functions.keys import city_key
from stratus.operators.relational import default_row, keep_new, keep_smallest

FACT_NEEDS = ["city", "country", "obs_date", "temp_celsius", "humidity", "pressure", "wind_speed"]
CITY_DIM_COORDINATES = ["latitude", "longitude"]


def fact_prepare(readings: DataFrame, fallback: dict | None = None) -> DataFrame:
    """Date and city keys and the four measures of each reading, named ``avg_*``.

    A frame lacking one of the columns the fact needs gives the fallback row
    (date 19000101, city ``Unknow``, four 0.0) once per input row; null values in
    a frame that has every column stay null.
    """
    if any(c not in readings.columns for c in FACT_NEEDS):
        return default_row(readings, fallback or S.FACT_FALLBACK, S.FACT)
    keep = [c for c in ("city", "timestamp") if c in readings.columns]
    return readings.select(
        *keep,
        date_key(F.col("obs_date")).alias("date_key"),
        city_key("city", "country").alias("city_key"),
        F.col("temp_celsius").alias("avg_temp_celsius"),
        F.col("humidity").cast("double").alias("avg_humidity"),
        F.col("pressure").cast("double").alias("avg_pressure"),
        F.col("wind_speed").alias("avg_wind_speed"),
    )


def measures_as_double(readings: DataFrame) -> DataFrame:
    """Humidity and pressure of each reading as doubles with the same value."""
    return readings.select(
        "city",
        "timestamp",
        F.col("humidity").cast("double").alias("humidity_value"),
        F.col("pressure").cast("double").alias("pressure_value"),
    )


def mean_measures(prefix: str = "avg_") -> list:
    """The four daily means over ``avg_*`` columns of :func:`fact_prepare` rows."""
    return [
        F.avg(f"{prefix}temp_celsius").alias("avg_temp_celsius"),
        F.avg(f"{prefix}humidity").alias("avg_humidity"),
        F.avg(f"{prefix}pressure").alias("avg_pressure"),
        F.avg(f"{prefix}wind_speed").alias("avg_wind_speed"),
    ]


def daily_averages(readings: DataFrame, with_readings: bool = False) -> DataFrame:
    """Mean temperature, humidity, pressure and wind per (date_key, city_key).

    ``readings`` are deduplicated silver rows without the default row. Spellings
    sharing a city key form one group; each mean skips nulls and is not rounded.
    The aggregation is partial on the map side, so only one row per group and
    task crosses the shuffle.
    """
    extra = [F.count(F.lit(1)).alias("readings")] if with_readings else []
    out = fact_prepare(readings).groupBy("date_key", "city_key").agg(*extra, *mean_measures())
    cols = [f.name for f in S.FACT.fields]
    if with_readings:
        cols = cols[:2] + ["readings"] + cols[2:]
    return out.select(*cols)


def date_dim_prepare(readings: DataFrame, fallback: dict | None = None) -> DataFrame:
    """Calendar attributes of each reading's ``obs_date``.

    A frame without the ``timestamp`` column gives the fallback row once per input row.
    """
    if "timestamp" not in readings.columns or "obs_date" not in readings.columns:
        return default_row(readings, fallback or S.DATE_DIM_FALLBACK, S.DATE_DIM)
    keep = [c for c in ("city", "timestamp") if c in readings.columns]
    return readings.select(*keep, *date_attributes(F.col("obs_date")))


def date_dim_distinct(readings: DataFrame) -> DataFrame:
    """One date dimension row per distinct ``obs_date`` of the readings."""
    dates = readings.select("obs_date").where(F.col("obs_date").isNotNull()).distinct()
    return dates.select(*date_attributes(F.col("obs_date")))


def city_dim_prepare(readings: DataFrame, fallback: dict | None = None) -> DataFrame:
    """A city dimension row of each reading, keyed by ``city_key(city, country)``.

    A frame lacking a coordinate gives the fallback row once per input row; a
    frame lacking city or country fails, since the key cannot be built.
    """
    for needed in ("city", "country"):
        if needed not in readings.columns:
            raise ValueError(f"city dimension rows need a {needed!r} column")
    if any(c not in readings.columns for c in CITY_DIM_COORDINATES):
        return default_row(readings, fallback or S.CITY_DIM_FALLBACK, S.CITY_DIM)
    keep = ["timestamp"] if "timestamp" in readings.columns else []
    return readings.select(
        city_key("city", "country").alias("city_key"),
        F.col("city").alias("city_name"),
        "country",
        "latitude",
        "longitude",
        *keep,
    )


def city_dim_distinct(city_rows: DataFrame) -> DataFrame:
    """One row per city key: the smallest by name, country and coordinates."""
    cols = [f.name for f in S.CITY_DIM.fields]
    return keep_smallest(city_rows.select(*cols), ["city_key"], cols[1:])


def new_cities(batch_cities: DataFrame, stored_cities: DataFrame) -> DataFrame:
    """Batch city rows whose key is not in the stored city dimension."""
    return keep_new(batch_cities, stored_cities, ["city_key"])


def existing_keys(stored_cities: DataFrame) -> DataFrame:
    """The distinct city keys of the stored city dimension."""
    return stored_cities.select("city_key").distinct()


def one_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """A dimension with one row per key: the smallest by the other columns."""
    return keep_smallest(dim, [key], [c for c in dim.columns if c != key])


def star_view(fact: DataFrame, date_dim: DataFrame, city_dim: DataFrame) -> DataFrame:
    """The fact joined to its date attributes and city attributes.

    A key held by several dimension rows uses the smallest one, so no fact row
    is repeated. Inner joins: the load writes both dimensions before the fact.
    """
    dates = one_row_per_key(date_dim.select(*[f.name for f in S.DATE_DIM.fields]), "date_key")
    cities = one_row_per_key(city_dim.select(*[f.name for f in S.CITY_DIM.fields]), "city_key")
    return (
        fact.select(*[f.name for f in S.FACT.fields])
        .join(dates, "date_key")
        .join(cities, "city_key")
        .select(
            *[f.name for f in S.FACT.fields],
            *[f.name for f in S.DATE_DIM.fields][1:],
            *[f.name for f in S.CITY_DIM.fields][1:],
        )
    )
