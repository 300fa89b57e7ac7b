"""Reading typed values out of parsed JSON documents (variants).

A variant keeps the difference between an absent key (SQL NULL from
``variant_get``) and a JSON null (``is_variant_null``), which the silver rules
need: an absent path gives the default row, a null leaf is copied as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ABSENT = "absent"
NULL = "null"
OBJECT = "object"
ARRAY = "array"
STRING = "string"
NUMBER = "number"
BOOLEAN = "boolean"


def parse_document(value: Column) -> Column:
    """Parse a line into a variant when it holds one JSON object, else NULL.

    White space around the object is allowed; blank or cut-off lines, arrays and
    scalars give NULL. Duplicate keys and NaN are refused by the parser.
    """
    return F.when(value.rlike(r"^\s*\{"), F.try_parse_json(value))


def at(doc: Column, path: str) -> Column:
    """The sub-document at a JSON path such as ``$.main.temp``; NULL when absent."""
    return F.variant_get(doc, path, "variant")


def type_name(v: Column) -> Column:
    """The variant's type as ``schema_of_variant`` writes it; NULL when absent."""
    return F.schema_of_variant(v)


def kind(v: Column, schema: Column) -> Column:
    """The JSON type of a sub-document from its :func:`type_name`.

    One of absent, null, object, array, string, number or boolean.
    """
    return (
        F.when(v.isNull(), F.lit(ABSENT))
        .when(schema == "VOID", F.lit(NULL))
        .when(schema.startswith("OBJECT"), F.lit(OBJECT))
        .when(schema.startswith("ARRAY"), F.lit(ARRAY))
        .when(schema == "STRING", F.lit(STRING))
        .when(schema == "BOOLEAN", F.lit(BOOLEAN))
        .when(
            schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | schema.startswith("DECIMAL"),
            F.lit(NUMBER),
        )
        .otherwise(F.lit("other"))
    )


def container_kind(v: Column) -> Column:
    """absent, null, object, array or ``other`` (any scalar), without deriving a schema."""
    return (
        F.when(v.isNull(), F.lit(ABSENT))
        .when(F.is_variant_null(v), F.lit(NULL))
        .when(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(OBJECT))
        .when(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(ARRAY))
        .otherwise(F.lit("other"))
    )


def number(v: Column, schema: Column) -> Column:
    """The value of a JSON number as a double, by its :func:`type_name`; NULL for any other type."""
    return F.when(F.substring(schema, 1, 3).isin("BIG", "DOU", "DEC"), F.try_variant_get(v, "$", "double"))


def text(v: Column, schema: Column) -> Column:
    """The text of a JSON string, unchanged, by its :func:`type_name`; NULL for any other type."""
    return F.when(schema == "STRING", F.try_variant_get(v, "$", "string"))


def as_double(v: Column, v_kind: Column) -> Column:
    """The value of a JSON number as a double; NULL for any other type."""
    return F.when(v_kind == NUMBER, F.try_variant_get(v, "$", "double"))


def is_whole(v: Column, v_kind: Column) -> Column:
    """True for a JSON number with no fractional part (``70`` or ``70.0``)."""
    d = F.try_variant_get(v, "$", "double")
    return (v_kind == NUMBER) & (d == F.floor(d))


def as_long(v: Column, v_kind: Column) -> Column:
    """The value of a whole JSON number as a long; NULL otherwise."""
    return F.when(is_whole(v, v_kind), F.try_variant_get(v, "$", "bigint"))


def as_string(v: Column, v_kind: Column) -> Column:
    """The text of a JSON string, unchanged; NULL for any other type."""
    return F.when(v_kind == STRING, F.try_variant_get(v, "$", "string"))


def with_top_level(doc: Column, key: str, text: Column) -> Column:
    """JSON text of an object document with top-level ``key`` set to the string ``text``.

    An earlier value of ``key`` is replaced at the top level only; every other
    field keeps its value and nesting (numbers keep their exact digits).
    """
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit(key))
    stamped = F.map_concat(kept, F.create_map(F.lit(key), text.cast("variant")))
    return F.to_json(F.to_variant_object(stamped))
