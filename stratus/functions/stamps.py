"""Zone-less ISO stamps and the per-second landing file names.

These format in the session time zone, which the lakehouse runs in UTC
(see :func:`stratus.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_timestamp(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS``, plus ``.ffffff`` only when the microseconds are not 0."""
    seconds = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    fraction = F.date_format(ts, "SSSSSS")
    return F.when(fraction == "000000", seconds).otherwise(
        F.concat(seconds, F.lit("."), fraction)
    )


def read_iso_timestamp(text: Column) -> Column:
    """Read text written by :func:`iso_timestamp` back as a UTC instant."""
    return F.concat(text, F.lit("Z")).try_cast("timestamp")


def landing_path(ts: Column) -> Column:
    """``YYYY/MM/DD/weather_data_YYYYMMDD_HHMMSS.json``: one file name per second."""
    return F.concat(
        F.date_format(ts, "yyyy/MM/dd"),
        F.lit("/weather_data_"),
        F.date_format(ts, "yyyyMMdd_HHmmss"),
        F.lit(".json"),
    )


def ingest_date(path: Column) -> Column:
    """The landing day named by the ``ingest_date=YYYY-MM-DD/`` folder of a path."""
    return F.try_to_date(F.regexp_extract(path, r"^ingest_date=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
