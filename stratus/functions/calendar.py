"""Calendar attributes of the date dimension and stamp parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with 'T', optional fraction and optional offset. Month and day
# may have one digit, as the date reader accepts them.
ISO_STAMP_PATTERN = (
    r"^\d{4}-\d{1,2}-\d{1,2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
)


def iso_date(stamp_text: Column) -> Column:
    """The date written before the first ``T``; an offset after the time is ignored.

    Numeric fields may have one digit (``2026-7-8``). The result is null when that
    part is not exactly a real date.
    """
    return F.try_to_date(F.substring_index(stamp_text, "T", 1), "yyyy-M-d")


def parse_iso_stamp(stamp_text: Column) -> Column:
    """Read an ISO stamp as an instant: a given offset is applied, none means UTC.

    Texts that are not ISO date-times with ``T`` naming a real date and time,
    including a space instead of ``T``, give null.
    """
    has_zone = stamp_text.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    absolute = F.when(has_zone, stamp_text).otherwise(F.concat(stamp_text, F.lit("Z")))
    return F.when(
        stamp_text.rlike(ISO_STAMP_PATTERN), absolute.try_cast("timestamp")
    )


def date_key(d: Column) -> Column:
    """The integer ``YYYYMMDD`` of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")


def calendar_parts(d: Column) -> dict[str, Column]:
    """Year, month, day of month and calendar quarter, as longs."""
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "quarter": F.quarter(d).cast("long"),
    }


def day_of_week(d: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(d).cast("long")


def day_name(d: Column) -> Column:
    """Full English weekday name; Spark formats dates in the US locale."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name."""
    return F.date_format(d, "MMMM")


def date_attributes(d: Column) -> list[Column]:
    """The date dimension columns of a date, in table order."""
    parts = calendar_parts(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day"].alias("day"),
        day_of_week(d).alias("day_of_week"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        parts["quarter"].alias("quarter"),
    ]
