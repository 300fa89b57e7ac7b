"""Parsing and validation of bronze lines.

:func:`inspect_lines` parses each line once into a variant and derives, in one
projection, everything later steps need: whether it parsed, the JSON type of
every required path, the typed values, which paths are absent and the reject
reason. Silver, the rejects table and the quality reports all read these
columns, so a line is never parsed twice.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import json_doc as J
from stratus.functions.calendar import parse_iso_stamp
from stratus.schemas import REQUIRED_PATHS

# JSON path of each value a silver row needs, keyed by its column name.
LEAF_PATHS = {
    "name": "$.name",
    "timestamp_text": "$.timestamp",
    "country": "$.sys.country",
    "lat": "$.coord.lat",
    "lon": "$.coord.lon",
    "temp": "$.main.temp",
    "humidity": "$.main.humidity",
    "pressure": "$.main.pressure",
    "wind_speed": "$.wind.speed",
    "description": "$.weather[0].description",
}
# The containers those values sit in.
PARENT_PATHS = {
    "sys": "$.sys",
    "coord": "$.coord",
    "main": "$.main",
    "wind": "$.wind",
    "weather": "$.weather",
    "weather0": "$.weather[0]",
}
# The top-level container of each nested value.
CONTAINERS = {
    "country": "sys",
    "lat": "coord",
    "lon": "coord",
    "temp": "main",
    "humidity": "main",
    "pressure": "main",
    "wind_speed": "wind",
    "description": "weather",
}
# Leaf columns in the order the required paths are reported.
LEAF_ORDER = list(LEAF_PATHS)
assert len(LEAF_ORDER) == len(REQUIRED_PATHS)

EXTRACTED_COLUMNS = [
    "name",
    "timestamp_text",
    "country",
    "lat",
    "lon",
    "temp",
    "humidity",
    "pressure",
    "wind_speed",
    "description",
]


NUMBERS = ("lat", "lon", "temp", "humidity", "pressure", "wind_speed")
WHOLE = ("humidity", "pressure")


def _v(name: str) -> Column:
    return F.col(f"_v_{name}")


def _absent(name: str) -> Column:
    return F.col(f"_t_{name}") == J.ABSENT


def inspect_lines(lines: DataFrame) -> DataFrame:
    """Add parse and validation columns to a frame of bronze lines.

    Keeps the input columns and adds ``parsed``, ``reason`` (null for accepted
    lines), ``missing_paths``, ``missing_key`` (the first key not found on the way
    to the first absent path), ``is_default``, the ten typed values of
    :data:`EXTRACTED_COLUMNS` and ``stamp``, the instant that the timestamp text
    names. Reasons, first match wins: ``malformed_json``, ``bad_type``,
    ``empty_weather``; then a line lacking a path is accepted as a default row;
    then ``bad_timestamp``.
    """
    base = list(lines.columns)
    doc = lines.select(*base, J.parse_document(F.col("value")).alias("_doc"))
    leaves = doc.select(*base, "_doc", *[J.at(F.col("_doc"), p).alias(f"_v_{n}") for n, p in LEAF_PATHS.items()])

    # A container that holds all its values needs no look of its own, which spares most lines six of them.
    def unless_whole(container: str) -> Column:
        of = "weather" if container == "weather0" else container
        lacks = reduce(or_, [_v(n).isNull() for n, c in CONTAINERS.items() if c == of])
        return F.when(lacks, J.at(F.col("_doc"), PARENT_PATHS[container]))

    subdocs = leaves.select(
        *base,
        F.col("_doc").isNotNull().alias("parsed"),
        *[_v(n) for n in LEAF_PATHS],
        *[unless_whole(n).alias(f"_v_{n}") for n in PARENT_PATHS],
        *[F.coalesce(J.type_name(_v(n)), F.lit(J.ABSENT)).alias(f"_t_{n}") for n in LEAF_PATHS],
    )

    def value(name: str) -> Column:
        read = (J.number if name in NUMBERS else J.text)(_v(name), F.col(f"_t_{name}"))
        return F.coalesce(F.col(f"_l_{name}").cast("double"), read) if name in WHOLE else read

    # Whole numbers are nearly always written as such: read as they are, they need no conversion.
    longs = subdocs.select("*", *[F.when(F.col(f"_t_{n}") == "BIGINT", F.try_variant_get(_v(n), "$", "bigint")).alias(f"_l_{n}") for n in WHOLE])
    # Every value is read once, by its own type. Code for the whole projection stays short enough to be compiled.
    values = longs.select(
        *base,
        "parsed",
        *[_v(n) for n in (*WHOLE, *PARENT_PATHS)],
        *[F.col(f"_l_{n}") for n in WHOLE],
        *[F.col(f"_t_{n}") for n in LEAF_PATHS],
        *[value(n).alias(n) for n in LEAF_PATHS],
    )

    def mistyped(name: str) -> Column:
        return F.col(name).isNull() & ~F.col(f"_t_{name}").isin(J.ABSENT, "VOID")

    def is_no(container: str, kind: str) -> Column:
        return _v(container).isNotNull() & F.try_variant_get(_v(container), "$", kind).isNull()

    bad_type = reduce(
        or_,
        [
            *[mistyped(n) for n in LEAF_PATHS if n != "timestamp_text"],
            F.col("_t_temp") == "VOID",
            *[F.coalesce(F.col(n) != F.floor(n), F.lit(False)) for n in WHOLE],
            *[is_no(n, "array<variant>" if n == "weather" else "struct<>") for n in PARENT_PATHS],
        ],
    )
    # Looked at only where no type is wrong: a list of weather is there, but nothing in it.
    empty_weather = _v("weather").isNotNull() & _v("weather0").isNull()
    absent = F.array_compact(F.array(*[F.when(_absent(n), F.lit(p)) for n, p in zip(LEAF_ORDER, REQUIRED_PATHS)]))
    nothing = F.array_compact(F.array(F.lit(None).cast("string")))
    missing_paths = F.when(reduce(or_, [_absent(n) for n in LEAF_PATHS]), absent).otherwise(nothing)
    # Of an absent path, the container is what is missing unless that is there.
    missing_key = F.coalesce(
        *[
            F.when(_absent(n), F.when(_v(CONTAINERS[n]).isNull(), F.lit(CONTAINERS[n])).otherwise(F.lit(p.split(".")[-1])) if n in CONTAINERS else F.lit(p))
            for n, p in zip(LEAF_ORDER, REQUIRED_PATHS)
        ]
    )
    whole = {n: F.coalesce(F.col(f"_l_{n}"), F.when(F.col(n) == F.floor(n), F.try_variant_get(_v(n), "$", "bigint"))) for n in WHOLE}
    flagged = values.select(
        *base,
        "parsed",
        F.when(F.col("parsed"), bad_type).alias("_bad_type"),
        F.when(F.col("parsed"), empty_weather).alias("_empty_weather"),
        F.when(F.col("parsed"), missing_paths).alias("missing_paths"),
        F.when(F.col("parsed"), missing_key).alias("missing_key"),
        *[whole.get(n, F.col(n)).alias(n) for n in LEAF_PATHS],
    )
    flagged = flagged.select("*", parse_iso_stamp(F.col("timestamp_text")).alias("stamp"))  # read once for all that use it
    has_missing = F.size("missing_paths") > 0
    reason = (
        F.when(~F.col("parsed"), F.lit("malformed_json"))
        .when(F.col("_bad_type"), F.lit("bad_type"))
        .when(F.col("_empty_weather"), F.lit("empty_weather"))
        .when(has_missing, F.lit(None).cast("string"))
        .when(F.col("stamp").isNull(), F.lit("bad_timestamp"))
    )
    result = [
        *[F.col(c) for c in base],
        F.col("parsed"),
        reason.alias("reason"),
        F.col("missing_paths"),
        F.col("missing_key"),
        (F.col("parsed") & ~F.col("_bad_type") & ~F.col("_empty_weather") & has_missing).alias(
            "is_default"
        ),
        *[F.col(c) for c in EXTRACTED_COLUMNS],
        F.col("stamp"),
    ]
    # The columns leave through one generator: a later filter on them (such as
    # "accepted lines only") then runs on the computed values instead of being
    # pushed into the scan with the parse copied into every reference.
    return flagged.select(F.inline(F.array(F.struct(*result))))


def top_level_keys(lines: DataFrame) -> DataFrame:
    """``parsed`` and the object's distinct top-level keys sorted by code point."""
    doc = lines.select(*lines.columns, J.parse_document(F.col("value")).alias("_doc"))
    keys = F.map_keys(F.try_variant_get(F.col("_doc"), "$", "map<string,variant>"))
    return doc.select(
        *lines.columns,
        F.col("_doc").isNotNull().alias("parsed"),
        F.when(F.col("_doc").isNotNull(), F.array_sort(F.array_distinct(keys))).alias(
            "top_keys"
        ),
    )
