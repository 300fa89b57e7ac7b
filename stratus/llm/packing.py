"""Packing of documents into training sequences by vector best-fit.

Each open sequence has three residual capacities: tokens, documents and
attention cost (the sum of squared lengths). Pieces are placed longest first;
among the sequences where a piece fits on every count, the one left with the
smallest weighted residual is chosen, or the one with the largest weighted dot
product of residual and piece.

Only the length of a piece decides where it goes, so the pieces of all documents
are packed together from the number of pieces of each length. Sequences filled
alike are kept as one run, which makes the plan as large as there are different
lengths, however many documents there are. Every piece then finds its place by
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.subwords import word_ids
from stratus.llm.text import id_and_text, slices
from stratus.session import written

WEIGHTS = np.array([1.0, 1e-3, 1e-3])
PIECES = "doc_id long, piece int, start long, length int, ids binary, ids_crc32 long, task int, nth long"
SMALL = 1_000_000  # rows of two numbers and a key that every executor can hold
_RANKS = 40  # bits for the rank of a piece among those of its length


def best_fit(counts: dict[int, int], capacity: np.ndarray, by: str = "residual") -> np.ndarray:
    """Where the pieces go of which there are ``counts`` by length: the runs of the plan, in order of length and rank.

    A run is ``length, rank, each, sequence, offset``: from ``rank`` on, every
    ``each`` pieces of ``length`` fill the next sequence from ``offset`` on.
    """
    room, first, size = np.empty((0, 3)), np.empty(0, np.int64), np.empty(0, np.int64)  # sequences filled alike
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        need, rank, left = np.array([length, 1, length**2], float), 0, counts[length]
        usable = (room[:, :2] >= 1).all(axis=1)
        room, first, size = room[usable], first[usable], size[usable]
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits) == 0:
                each = int((capacity // need).min())
                best, new = len(room), -(-left // each)
                room, first, size = np.vstack([room, capacity]), np.append(first, opened), np.append(size, new)
                opened += new
            elif by == "dot":  # a sequence that takes a piece falls behind its like
                best, each = fits[np.argmax((room[fits] / capacity * (need / capacity)) @ WEIGHTS)], 1
            else:  # a sequence that takes a piece is the best for the next one too
                best = fits[np.argmin(np.square((room[fits] - need) / capacity) @ WEIGHTS)]
                each = int((room[best] // need).min())
            placed = min(left, each * int(size[best]))
            runs.append((length, rank, each, first[best], capacity[0] - room[best, 0]))
            whole, rest = divmod(placed, each)
            parts = [(whole, each), (min(rest, 1), rest), (size[best] - whole - min(rest, 1), 0)]
            parts = [(n, took) for n, took in parts if n]
            sizes = np.array([n for n, _ in parts], np.int64)
            rooms = room[best] - np.array([[took] for _, took in parts]) * need
            firsts = first[best] + np.cumsum(sizes) - sizes
            room[best], first[best], size[best] = rooms[0], firsts[0], sizes[0]
            if len(parts) > 1:
                room, first, size = np.vstack([room, rooms[1:]]), np.append(first, firsts[1:]), np.append(size, sizes[1:])
            rank, left = rank + placed, left - placed
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def _pieces(docs: DataFrame, path: str, end_id: int, max_tokens: int, with_ids: bool) -> DataFrame:
    """All pieces, with their ids if asked for, numbered by ``nth`` among those of the same length in a ``task``."""
    last = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task, seen = word_ids(path), TaskContext.get().partitionId(), Counter()
        types = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.int32(), pa.int64())
        for batch in batches:
            for part in slices(batch, "text"):
                found = []
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].cast(pa.large_binary()).to_pylist(), strict=True):
                    ids = ids_of.of_text(text) + last
                    for k, at in enumerate(range(0, len(ids), 4 * max_tokens)):
                        piece = ids[at : at + 4 * max_tokens]
                        length = len(piece) // 4
                        found.append((doc_id, k, at // 4, length, piece if with_ids else None, zlib.crc32(piece), task, seen[length]))
                        seen[length] += 1
                names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32", "task", "nth"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)

    return written(id_and_text(docs).mapInArrow(cut, PIECES), "pieces")


def packed(
    docs: DataFrame, path: str, end_id: int, max_tokens: int = 4096, max_docs: int | None = None, max_cost: int | None = None, by: str = "residual",
    with_ids: bool = True,
) -> DataFrame:
    """Every piece of every document of ``docs`` (``doc_id``, ``text``), with its ids and its place in a sequence.

    A document is its ids by the tokenizer file ``path``, then ``end_id``; only those
    over ``max_tokens`` are cut. ``max_docs`` and ``max_cost`` default to what never
    binds before the tokens do. ``ids`` are little-endian unsigned 32-bit numbers, and
    ``ids_crc32`` is their checksum. Without ``with_ids``, ``ids`` is null and only the plan
    is written and moved.
    Null and empty texts are packed as ``end_id`` alone; equal rows are packed each.
    Sequences are numbered from 0; their pieces can come from any part of ``docs``,
    and rows are in no order.
    """
    capacity = np.array([max_tokens, max_docs or max_tokens, max_cost or max_tokens**2], float)
    pieces = _pieces(docs, path, end_id, min(max_tokens, int(capacity[2] ** 0.5)), with_ids)  # a piece must fit an empty sequence
    counts = written(pieces.groupBy("task", "length").agg(F.count("*").alias("n")), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # a row for each length at most
    runs = best_fit({r.length: r.n for r in totals}, capacity, by)
    plan = docs.sparkSession.sparkContext.broadcast(runs)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        runs, length, rank = plan.value, length.to_numpy().astype(np.int64), rank.to_numpy()
        at = np.searchsorted((runs[:, 0] << _RANKS) + runs[:, 1], (length << _RANKS) + rank, "right") - 1
        _, first, each, sequence, offset = runs[at].T
        turn, k = np.divmod(rank - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + k * length)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    if counts.count() <= SMALL:
        firsts = F.broadcast(firsts)
    placed = pieces.join(firsts, ["task", "length"]).withColumn("place", place("length", F.col("first") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "ids_crc32", "place.sequence_id", "place.offset")
