"""Column functions: each takes and returns Spark Columns built from built-ins."""

from stratus.functions.calendar import (
    calendar_parts,
    date_attributes,
    date_key,
    day_name,
    day_of_week,
    iso_date,
    month_name,
    parse_iso_stamp,
)
from stratus.functions.keys import city_key
from stratus.functions.stamps import iso_timestamp, landing_path, read_iso_timestamp
from stratus.functions.temperature import kelvin_to_celsius, kelvin_to_fahrenheit, round_2dp

__all__ = [
    "calendar_parts",
    "city_key",
    "date_attributes",
    "date_key",
    "day_name",
    "day_of_week",
    "iso_timestamp",
    "month_name",
    "parse_iso_stamp",
    "read_iso_timestamp",
]
