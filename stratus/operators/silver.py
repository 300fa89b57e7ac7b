"""Bronze to silver: quarantine, flatten, default row, deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stratus import schemas as S
from stratus.functions import json_doc as J
from stratus.functions.calendar import iso_date, parse_iso_stamp
from stratus.functions.temperature import kelvin_to_celsius, kelvin_to_fahrenheit
from stratus.operators.documents import EXTRACTED_COLUMNS, inspect_lines
from stratus.operators.relational import keep_new, keep_smallest

LINE_KEY = ["path", "line_no"]
READING_KEY = ["city", "timestamp"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no): a line read twice is one line of one file."""
    return lines.dropDuplicates(LINE_KEY)


def default_city(name: Column) -> Column:
    """``Unknown`` for an empty or null name, else the name exactly as written."""
    return F.when(name.isNull() | (name == ""), F.lit(S.DEFAULT_CITY)).otherwise(name)


def default_silver_values() -> dict[str, Column]:
    """The fixed silver row of a document lacking a required path."""
    return {
        "city": F.lit(S.DEFAULT_CITY),
        "country": F.lit(S.DEFAULT_COUNTRY),
        "latitude": F.lit(S.DEFAULT_COORDINATE),
        "longitude": F.lit(S.DEFAULT_COORDINATE),
        "temp_celsius": F.lit(None).cast("double"),
        "temp_fahrenheit": F.lit(None).cast("double"),
        "humidity": F.lit(None).cast("long"),
        "pressure": F.lit(None).cast("long"),
        "wind_speed": F.lit(None).cast("double"),
        "description": F.lit(None).cast("string"),
        "timestamp": parse_iso_stamp(F.lit(S.DEFAULT_TIMESTAMP_TEXT)),
        "obs_date": F.lit(S.DEFAULT_DATE),
    }


def is_default_reading(city: Column, country: Column, timestamp: Column) -> Column:
    """True for the default row: ``Unknown``, ``Unknown`` at 1900-01-01T00:00:00."""
    return (
        (city == S.DEFAULT_CITY)
        & (country == S.DEFAULT_COUNTRY)
        & (timestamp == parse_iso_stamp(F.lit(S.DEFAULT_TIMESTAMP_TEXT)))
    )


def real_silver_values() -> dict[str, Column]:
    """Silver columns of an accepted document that holds every required path."""
    return {
        "city": default_city(F.col("name")),
        "country": F.col("country"),
        "latitude": F.col("lat"),
        "longitude": F.col("lon"),
        "temp_celsius": kelvin_to_celsius(F.col("temp")),
        "temp_fahrenheit": kelvin_to_fahrenheit(F.col("temp")),
        "humidity": F.col("humidity"),
        "pressure": F.col("pressure"),
        "wind_speed": F.col("wind_speed"),
        "description": F.col("description"),
        "timestamp": F.col("stamp"),
        "obs_date": iso_date(F.col("timestamp_text")),
    }


def silver_rows(inspected: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Silver rows of the accepted lines of an :func:`inspect_lines` frame.

    ``keep`` names input columns to carry along (such as ``path`` or ``landed_at``).
    """
    accepted = inspected.where(F.col("reason").isNull())
    real = real_silver_values()
    default = default_silver_values()
    cols = [
        F.when(F.col("is_default"), default[c]).otherwise(real[c]).alias(c)
        for c in S.SILVER_COLUMNS
    ]
    return accepted.select(*keep, *cols)


def flatten(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One typed silver row per accepted bronze line (default row where a path is absent)."""
    return silver_rows(inspect_lines(lines), keep)


def quarantine(lines: DataFrame, strict: bool = False, counts: Observation | None = None) -> DataFrame:
    """:func:`rejects` of bronze lines that are not inspected yet."""
    return rejects(inspect_lines(lines), strict, counts)


def rejects(inspected: DataFrame, strict: bool = False, counts: Observation | None = None) -> DataFrame:
    """One row per distinct rejected line: ``path, line_no, reason, value``.

    With ``counts``, the number of rejects per reason is reported through the
    observation once the frame is written. ``strict=True`` makes the frame fail
    on the first reject instead of setting it aside.
    """
    rejected = inspected.where(F.col("reason").isNotNull())
    rejected = rejected.select("path", "line_no", "reason", "value")
    if strict:
        message = F.concat(
            F.lit("rejected bronze line "), F.col("path"), F.lit(":"),
            F.col("line_no").cast("string"), F.lit(" ("), F.col("reason"), F.lit(")"),
        )
        rejected = rejected.withColumn(
            "reason", F.coalesce(F.raise_error(message).cast("string"), F.col("reason"))
        )
    rejected = distinct_lines(rejected)
    if counts is not None:
        rejected = rejected.observe(
            counts,
            *[F.count_if(F.col("reason") == r).alias(r) for r in S.REJECT_REASONS],
        )
    return rejected


def defaulted(inspected: DataFrame) -> DataFrame:
    """One row per distinct line that became the default row, with what helps to trace it.

    ``missing_key`` is the first key not found; ``name``, ``timestamp_text`` and
    ``message`` are the document's top-level texts of these names (the last one is
    how the service words its errors), null when absent or not a text.
    """
    message = J.at(J.parse_document(F.col("value")), "$.message")
    keep = [*LINE_KEY, "missing_key", "name", "timestamp_text", J.as_string(message, J.kind(message, J.type_name(message))).alias("message")]
    if "landed_at" in inspected.columns:
        keep.append("landed_at")
    return distinct_lines(inspected.where(F.col("reason").isNull() & F.col("is_default")).select(*keep))


def sentinel_report(lines: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Per distinct line not rejected for its form: which required paths are absent.

    Lines rejected as malformed, badly typed or with an empty weather list are
    left out; ``is_default`` marks lines that become the default row. With
    ``counts``, the number of default rows is reported as ``default_rows``.
    """
    inspected = inspect_lines(lines).where(
        F.col("reason").isNull() | (F.col("reason") == "bad_timestamp")
    )
    out = distinct_lines(inspected.select(*LINE_KEY, "missing_paths", "is_default"))
    if counts is not None:
        out = out.observe(counts, F.count_if(F.col("is_default")).alias("default_rows"))
    return out


def dedup_readings(rows: DataFrame, keys: Sequence[str] = READING_KEY) -> DataFrame:
    """One silver row per reading (city, timestamp); the smallest row wins.

    The city is compared exactly and the timestamp as an instant; country is not
    in the key. Every default row shares one key and collapses into one row.
    """
    order = [c for c in S.SILVER_TIEBREAK if c not in keys]
    return keep_smallest(rows.select(*S.SILVER_COLUMNS), keys, order)


# Two rows of one reading (same city and instant) have dates at most this many
# days apart: a row's date is that of its stamp text, which lies within a day of
# the instant's UTC date whatever offset the text carries.
DATE_MARGIN_DAYS = 2


def touched_dates(rows: DataFrame, margin: int = 0) -> DataFrame:
    """The distinct dates of ``rows``, widened by ``margin`` days on each side.

    Its size is bounded by the number of calendar days the rows span, so it is
    broadcast: joined to a table partitioned by ``obs_date`` it prunes the
    table's partitions at run time.
    """
    dates = rows.select("obs_date").where(F.col("obs_date").isNotNull())
    if margin:
        dates = dates.select(
            F.explode(
                F.sequence(F.date_sub("obs_date", margin), F.date_add("obs_date", margin))
            ).alias("obs_date")
        )
    return F.broadcast(dates.distinct())


def listed(dates: DataFrame) -> list[str | None]:
    """The values of a frame of distinct dates as texts, one for each calendar day at most.

    With these at hand, :func:`rows_of_dates` reads no other partition. A join leaves
    partitions out only where the plan of ``dates`` has a selective filter, which that
    of stored or cached rows has not.
    """
    return [row[0] for row in dates.select(F.col("obs_date").cast("string")).collect()]


def rows_of_dates(table: DataFrame, dates: DataFrame | Sequence[str | None]) -> DataFrame:
    """Rows of a silver table (partitioned by ``obs_date``) on the given dates; a list may name None for rows without one."""
    if isinstance(dates, DataFrame):
        return table.join(dates, "obs_date", "left_semi")
    known = F.col("obs_date").isin([d for d in dates if d is not None])
    return table.where(known | F.col("obs_date").isNull() if None in dates else known)


def new_readings(rows: DataFrame, table: DataFrame, cached: bool = False) -> DataFrame:
    """Rows whose reading (city, timestamp) a silver table does not hold yet.

    Only the table's partitions within :data:`DATE_MARGIN_DAYS` of the rows'
    dates, and the one of rows without a date, can hold such a reading, so a
    daily load reads a few partitions of silver, not all of it. Dates of ``cached``
    (or stored) rows are looked up first.
    """
    return keep_new(rows, rows_near(table, rows, cached).select(*READING_KEY), READING_KEY)


def rows_near(table: DataFrame, rows: DataFrame, cached: bool = False) -> DataFrame:
    """The rows of a silver table that can hold the readings of ``rows``: near their dates, or without one."""
    if cached:
        return rows_of_dates(table, [*listed(touched_dates(touched_dates(rows), DATE_MARGIN_DAYS)), None])
    near = rows_of_dates(table, touched_dates(rows, DATE_MARGIN_DAYS)).select(*table.columns)
    return near.unionByName(table.where(F.col("obs_date").isNull()))


def silver_batch(lines: DataFrame) -> DataFrame:
    """Deduplicated silver rows of a set of bronze lines, the default row included."""
    return dedup_readings(flatten(lines, keep=()))


# JSON path of each detail that silver can hold besides.
DETAIL_PATHS = {
    "feels_like_celsius": "$.main.feels_like", "wind_deg": "$.wind.deg", "cloud_cover": "$.clouds.all", "visibility": "$.visibility", "rain_1h": "$.rain['1h']",
}


def with_details(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Readings with the columns of :data:`stratus.schemas.DETAILS`, null where their document has no such number.

    They all come from one document: of the accepted lines with the reading's city
    and timestamp the one landed last (by ``landed_at`` where ``lines`` has it), then
    that with the largest path and line number.
    """
    landed = [c for c in ("landed_at", *LINE_KEY) if c in lines.columns]
    inspected = without_default(silver_rows(inspect_lines(lines), [*landed, "value"]))
    found = inspected.select(*READING_KEY, *landed, J.parse_document(F.col("value")).alias("_doc"))
    found = found.select(*READING_KEY, *landed, *[J.at(F.col("_doc"), path).alias(c) for c, path in DETAIL_PATHS.items()])
    number = {c: J.as_double(F.col(c), J.kind(F.col(c), J.type_name(F.col(c)))) for c in DETAIL_PATHS}
    number["feels_like_celsius"] = kelvin_to_celsius(number["feels_like_celsius"])
    details = F.struct(*[number[c].alias(c) for c in DETAIL_PATHS])
    last = found.groupBy(*READING_KEY).agg(F.max_by(details, F.struct(*landed)).alias("_details"))
    return readings.select(*S.SILVER_COLUMNS).join(last, READING_KEY, "left").select(*S.SILVER_COLUMNS, *[f"_details.{c}" for c in DETAIL_PATHS])


def stored_readings(silver: DataFrame) -> DataFrame:
    """The readings of a stored silver table that analyst queries use.

    Rows without a timestamp and default rows are dropped (a row of city
    ``Unknown`` with real values stays); one row per (city, timestamp).
    """
    return dedup_readings(silver.where(_is_reading()))


def _is_reading() -> Column:
    default = is_default_reading(F.col("city"), F.col("country"), F.col("timestamp"))
    return F.col("timestamp").isNotNull() & ~F.coalesce(default, F.lit(False))


def each_reading_once(silver: DataFrame) -> DataFrame:
    """Silver rows with repeated readings reduced to one; default rows and rows without a timestamp stay as they are."""
    return stored_readings(silver).unionByName(silver.where(~_is_reading()).select(*S.SILVER_COLUMNS))


def without_default(readings: DataFrame) -> DataFrame:
    """Readings other than the default row."""
    return readings.where(
        ~F.coalesce(
            is_default_reading(F.col("city"), F.col("country"), F.col("timestamp")), F.lit(False)
        )
    )


__all__ = [
    "EXTRACTED_COLUMNS",
    "dedup_readings",
    "default_city",
    "distinct_lines",
    "flatten",
    "is_default_reading",
    "new_readings",
    "rows_of_dates",
    "touched_dates",
    "defaulted",
    "quarantine",
    "rejects",
    "sentinel_report",
    "silver_batch",
    "silver_rows",
    "stored_readings",
    "without_default",
]
