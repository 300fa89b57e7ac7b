"""Relational building blocks that take any key columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_smallest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, ascending, nulls last.

    Strings compare by code point. Spark plans this as a partial top-1 on each
    side of the shuffle, so only one row per key and map task is shuffled.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def keep_new(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key matches no row of ``stored`` (exact comparison).

    Only the key columns of ``stored`` are read. Catalyst broadcasts the stored
    keys when their size is under the broadcast threshold and otherwise shuffles
    both sides on the key.
    """
    return batch.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def default_row(df: DataFrame, values: dict, schema) -> DataFrame:
    """One copy of ``values`` per input row, typed by ``schema``."""
    return df.select(
        *[F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def null_safe_distinct_count(cols: Sequence[Column]) -> Column:
    """Number of distinct combinations of ``cols`` with nulls equal to each other."""
    return F.count_distinct(F.struct(*[F.struct(c.isNull(), c) for c in cols]))
