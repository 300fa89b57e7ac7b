"""Table schemas of the lakehouse and the fixed default rows.

Each schema is declared once here; readers apply it and writers select columns
in this order, so a partition column never moves to the end of a frame.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

BRONZE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SILVER = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("temp_celsius", T.DoubleType()),
        T.StructField("temp_fahrenheit", T.DoubleType()),
        T.StructField("humidity", T.LongType()),
        T.StructField("pressure", T.LongType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("obs_date", T.DateType()),
    ]
)

# What silver can hold besides, for readings whose document says so.
DETAILS = T.StructType([T.StructField(c, T.DoubleType()) for c in ("feels_like_celsius", "wind_deg", "cloud_cover", "visibility", "rain_1h")])

SILVER_COLUMNS = [f.name for f in SILVER.fields]

# Columns that decide which row survives when several rows share (city, timestamp).
SILVER_TIEBREAK = [
    "country",
    "latitude",
    "longitude",
    "temp_celsius",
    "temp_fahrenheit",
    "humidity",
    "pressure",
    "wind_speed",
    "description",
    "obs_date",
]

REJECTS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Documents that became the default row, with the key they lacked.
DEFAULTED = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("missing_key", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp_text", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

# Rejects and defaulted documents are kept by the day folder that they landed in.
INGEST_DATE = T.StructField("ingest_date", T.DateType())

FACT = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("city_key", T.StringType()),
        T.StructField("avg_temp_celsius", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_pressure", T.DoubleType()),
        T.StructField("avg_wind_speed", T.DoubleType()),
    ]
)

DATE_DIM = T.StructType(
    [
        T.StructField("date_key", T.LongType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("day_of_week", T.LongType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.LongType()),
    ]
)

CITY_DIM = T.StructType(
    [
        T.StructField("city_key", T.StringType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

GEO_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("label", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# What the columns hold, by table, for users of the catalog.
_PLACE = {"country": "Country of the city", "latitude": "Latitude of the city", "longitude": "Longitude of the city"}
_LINE = {"path": "File that the line was landed in", "line_no": "Number of the line in its file", "ingest_date": "Day folder that the file was landed in"}
COMMENTS = {
    "silver": _PLACE
    | {
        "city": "Name of the city",
        "temp_celsius": "Temperature in Celsius",
        "temp_fahrenheit": "Temperature in Fahrenheit",
        "humidity": "Humidity percentage",
        "pressure": "Atmospheric pressure in hPa",
        "wind_speed": "Wind speed in meters per second",
        "description": "Text description of weather conditions",
        "timestamp": "Timestamp of data collection",
        "obs_date": "Date of data collection, by which the table is partitioned",
        "feels_like_celsius": "Temperature as people feel it, in Celsius",
        "wind_deg": "Direction that the wind comes from, in degrees",
        "cloud_cover": "Cloud cover percentage",
        "visibility": "Visibility in meters",
        "rain_1h": "Rain of the last hour in mm",
    },
    "fact": {
        "date_key": "Date key for joining with DateDim",
        "city_key": "City key for joining with CityDim",
        "avg_temp_celsius": "Average temperature in Celsius",
        "avg_humidity": "Average humidity",
        "avg_pressure": "Average pressure",
        "avg_wind_speed": "Average wind speed",
    },
    "date_dim": {
        "date_key": "Unique identifier for the date",
        "full_date": "Full date in DATE format",
        "year": "Year",
        "month": "Month number (1-12)",
        "day": "Day of the month",
        "day_of_week": "Day of the week (0-6)",
        "day_name": "Name of the day",
        "month_name": "Name of the month",
        "quarter": "Quarter of the year (1-4)",
    },
    "city_dim": _PLACE | {"city_key": "Unique identifier for the city", "city_name": "Name of the city"},
    "rejects": _LINE | {"reason": "Why the line cannot become a silver row", "value": "Text of the line"},
    "defaulted": _LINE
    | {
        "missing_key": "First key that the document lacks",
        "name": "Name of the city as the document has it",
        "timestamp_text": "Timestamp as the document has it",
        "message": "Message of the weather service, as in its error replies",
    },
}

# The ten document paths a silver row is built from, in the order they are reported.
REQUIRED_PATHS = [
    "name",
    "timestamp",
    "sys.country",
    "coord.lat",
    "coord.lon",
    "main.temp",
    "main.humidity",
    "main.pressure",
    "wind.speed",
    "weather[0].description",
]

# Reject reasons, in the order they are tested.
REJECT_REASONS = ["malformed_json", "bad_type", "empty_weather", "bad_timestamp"]

# The silver row that stands in for a document lacking a required path.
DEFAULT_CITY = "Unknown"
DEFAULT_COUNTRY = "Unknown"
DEFAULT_COORDINATE = 0.0
DEFAULT_TIMESTAMP_TEXT = "1900-01-01T00:00:00"
DEFAULT_DATE = _dt.date(1900, 1, 1)

# Defaults the gold projections emit for a frame that lacks a column they need.
FACT_FALLBACK = {
    "date_key": 19000101,
    "city_key": "Unknow",
    "avg_temp_celsius": 0.0,
    "avg_humidity": 0.0,
    "avg_pressure": 0.0,
    "avg_wind_speed": 0.0,
}
DATE_DIM_FALLBACK = {
    "date_key": 19000101,
    "full_date": None,
    "year": 1900,
    "month": 1,
    "day": 1,
    "day_of_week": None,
    "day_name": None,
    "month_name": None,
    "quarter": None,
}
CITY_DIM_FALLBACK = {
    "city_key": "Unknown",
    "city_name": "Unknown",
    "country": "Unknown",
    "latitude": 0.0,
    "longitude": 0.0,
}
