"""Whole-number vectors of an embeddings table, and their meeting with a set of queries in blocks.

Rows are dealt into blocks by the hash of their id, queries likewise; every block of
rows meets every block of queries once, in a group of its own. A group holds at most
about ``ROW_BLOCK`` rows and ``QUERY_BLOCK`` queries, however large the table, and no
pair of a row and a query leaves it unless the work on the group returns it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import written

ROW_BLOCK, QUERY_BLOCK = 1 << 16, 1 << 13
LEAST_BLOCK, EVEN_BLOCKS = 1 << 12, 64  # small tables still fill up to 64 tasks


def whole_vectors(table: DataFrame, scale: int, column: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` with every component x turned into floor(``scale`` * x).

    Left out: null and empty vectors, and those with a null or non-finite component.
    """
    x = F.transform(F.col(column), lambda c: c.cast("double"))
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    kept = table.where(F.coalesce((F.size(column) > 0) & usable, F.lit(False)))
    return kept.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.transform(x, lambda c: F.floor(c * scale)).alias("vector")
    )


def of_one_length(vectors: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``vectors`` written to the shared folder, and their number.

    Vectors of another length than that of the smallest ``vec_id`` are left out.
    """
    stored = written(vectors, name)
    n, length = stored.agg(F.count("*"), F.min_by(F.size("vector"), "vec_id")).first()
    return stored.where(F.size("vector") == F.lit(length)), n


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists of integers as the rows of a matrix."""
    if len(column) == 0:
        return np.empty((0, 0), np.int64)
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def in_blocks(
    rows: DataFrame, n_rows: int, queries: DataFrame, n_queries: int, meet: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``meet(rows, queries)`` for every block of rows with every block of queries.

    Both frames have ``vec_id``; columns that only one of them has are null for the other
    before they are parted again, so ``meet`` should read its own side's columns only.
    """
    row_blocks = max(-(-n_rows // ROW_BLOCK), min(EVEN_BLOCKS, -(-n_rows // LEAST_BLOCK)), 1)
    query_blocks = max(-(-n_queries // QUERY_BLOCK), 1)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.withColumn("row_block", block(row_blocks)).select("*", every(query_blocks).alias("query_block"), F.lit(False).alias("asks"))
    asked = queries.withColumn("query_block", block(query_blocks)).select("*", every(row_blocks).alias("row_block"), F.lit(True).alias("asks"))

    def run(group: pa.Table) -> pa.Table:
        asks = group["asks"]
        return meet(group.filter(pc.invert(asks)), group.filter(asks))

    both = dealt.unionByName(asked, allowMissingColumns=True)
    # the number of partitions is given, since the data of a block is small next to the work on it
    return both.repartition(2 * row_blocks * query_blocks, "row_block", "query_block").groupBy("row_block", "query_block").applyInArrow(run, schema)
