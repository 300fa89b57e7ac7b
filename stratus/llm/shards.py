"""Shards of near equal size by minimax contiguous partition.

Equal texts fall into one of ``CELLS`` cells by their hash. The cells, in order,
are the atomic groups: their sizes are all that the search needs, however large
the corpus. A binary search finds the smallest capacity with which a greedy pass
fits the cells into the wanted number of shards; the cuts then go as near to even
shares as that capacity allows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.text import id_and_text
from stratus.session import written

CELLS = 1 << 16
RUNS = 256  # numbered side by side in each shard


def _fits(ends: np.ndarray, shards: int, capacity: int) -> bool:
    done = 0
    for _ in range(shards):
        k = np.searchsorted(ends, done + capacity, "right")
        if k == len(ends):
            return True
        done = ends[k - 1] if k else 0
    return False


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Where shards 1, 2, ... begin among ordered groups of these sizes, the largest shard being as small as can be."""
    ends = np.cumsum(np.append(0, sizes))
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _fits(ends[1:], shards, middle) else (middle + 1, high)
    earliest = [len(sizes)]  # from here on, the later shards can still take the rest
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(ends, ends[earliest[-1]] - low, "left")))
    cuts = [0]
    for k, least in zip(range(1, shards), earliest[:0:-1], strict=True):
        even = ends[-1] * k / shards
        near = int(np.searchsorted(ends, even))
        near -= bool(near and even - ends[near - 1] < ends[near] - even)
        most = int(np.searchsorted(ends, ends[cuts[-1]] + low, "right")) - 1
        cuts.append(min(max(near, least, cuts[-1]), most))
    return cuts[1:]


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id``, ``text``).

    ``size`` is the text's UTF-8 bytes plus one. Equal texts share a shard; a null
    text counts as an empty one. ``slot`` numbers a shard's rows from 0 without gaps;
    repeated rows get a slot each.
    """
    text = F.coalesce("text", F.lit(""))
    sized = written(
        id_and_text(docs).select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(CELLS)).cast("int").alias("cell"), F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)).cast("int").alias("run"),
        ),
        "sized",
    )
    sizes = np.zeros(CELLS, np.int64)
    for row in sized.groupBy("cell").agg(F.sum("size").alias("size")).collect():  # at most CELLS rows
        sizes[row.cell] = row["size"]
    cuts = minimax_cuts(sizes, shards)
    shard = sum((F.when(F.col("cell") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = sized.withColumn("shard", shard.cast("int"))
    before = placed.groupBy("shard", "run").count().select(
        "shard", "run", (F.sum("count").over(Window.partitionBy("shard").orderBy("run")) - F.col("count")).alias("before")
    )
    in_run = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "cell"))
    return placed.withColumn("in_run", in_run).join(F.broadcast(before), ["shard", "run"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("in_run") - 1).cast("long").alias("slot")
    )
