"""Exact top-k search by inner product over a bit-sliced index.

Every component of a block of vectors is kept as a few bitmaps, one for each of its
leading bits, with one bit per row. A query adds up the bitmaps, weighted by its own
components, with the logic of a binary adder; that gives all rows' coarse scores as
bitmaps too. Read from the most significant one downward, they tell the k-th highest
coarse score, then all rows that the bits left out could still lift among the first k.
These boundary rows alone are scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.vectors import in_blocks, matrix, of_one_length, whole_vectors

SLICES = 6  # leading bits kept of each component


def packed(bits: np.ndarray) -> np.ndarray:
    """The last axis of a boolean array as 64-bit words."""
    bits = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)])
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(np.uint64)


def added(piles: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """The sum of bitmaps as bitmaps, the least significant one first; ``piles[w]`` are those that count 2**w."""
    total = []
    while piles:
        w = len(total)
        pile = np.concatenate(piles.pop(w)) if w in piles else None
        while pile is not None and len(pile) > 1:
            third = len(pile) // 3 or 1
            a, b = pile[:third], pile[third : 2 * third]
            odd, carry = a ^ b, a & b
            rest = pile[2 * third :]
            if len(rest) >= third:
                c, rest = rest[:third], rest[third:]
                carry |= odd & c
                odd ^= c
            piles.setdefault(w + 1, []).append(carry)
            pile = np.concatenate([odd, rest]) if len(rest) else odd
        total.append(pile[0] if pile is not None else None)
    return total


class BitSlicedIndex:
    """The leading bits of whole-number vectors (one per row of ``vectors``) as bitmaps over the rows."""

    def __init__(self, vectors: np.ndarray, slices: int = SLICES):
        self.vectors = vectors
        self.least = vectors.min(axis=0)
        width = int((vectors.max(axis=0) - self.least).max()).bit_length()
        self.shift, self.slices = max(width - slices, 0), min(width, slices)
        coarse = ((vectors - self.least) >> self.shift).T
        self.maps = np.stack([packed(coarse >> b & 1 == 1) for b in range(self.slices)], axis=1) if width else None
        self.rows = packed(np.ones(len(vectors), bool))

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Coarse scores of all rows: components below zero count the distance to the top instead."""
        weights, below = np.abs(query), query < 0
        piles: dict[int, list[np.ndarray]] = {}
        for j in range(int(weights.max()).bit_length()):
            dims = np.flatnonzero(weights >> j & 1)
            if len(dims):
                maps = self.maps[dims] ^ np.where(below[dims], ~np.uint64(0), np.uint64(0))[:, None, None]
                for b in range(self.slices):
                    piles.setdefault(j + b, []).append(maps[:, b])
        return added(piles)

    def boundary(self, query: np.ndarray, k: int, among: np.ndarray) -> np.ndarray:
        """Numbers of all rows of the bitmap ``among`` that can belong to the k with the highest scores."""
        if self.maps is not None and query.any() and int(np.bitwise_count(among).sum()) > k:
            total = [np.zeros_like(among) if s is None else s for s in self.scores(query)]
            left, wanted, kth = among, k, 0
            for w in reversed(range(len(total))):
                hit = left & total[w]
                n = int(np.bitwise_count(hit).sum())
                if n >= wanted:
                    left, kth = hit, kth | 1 << w
                else:
                    left, wanted = left & ~total[w], wanted - n
            # the bits left out of a row's components add less than 2**shift times the query's components
            floor = kth - (int(np.abs(query).sum()) * ((1 << self.shift) - 1) >> self.shift)
            if floor > 0:
                above, equal = np.zeros_like(among), among
                for w in reversed(range(len(total))):
                    if floor >> w & 1:
                        equal = equal & total[w]
                    else:
                        above, equal = above | equal & total[w], equal & ~total[w]
                among = above | equal
        return np.flatnonzero(np.unpackbits(among.view(np.uint8), bitorder="little"))

    def top(self, query: np.ndarray, ids: np.ndarray, k: int, but: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k rows with the highest inner products, other than those with the id ``but``; ties by id."""
        own = np.flatnonzero(ids == but)
        among = self.rows.copy()
        np.bitwise_and.at(among, own // 64, ~(np.uint64(1) << (own % 64).astype(np.uint64)))
        rows = self.boundary(query, k, among)
        scores = self.vectors[rows] @ query
        first = np.lexsort((ids[rows], -scores))[:k]
        return ids[rows[first]], scores[first]


def nearest_by_product(table: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` rows with the highest inner products.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; they meet all rows with
    another ``vec_id``. Components count as floor(``scale`` * x), so scores are whole numbers,
    exact while they stay below 2**63. Ties go to the smaller ``vec_id``; with fewer than ``k``
    other rows all are returned. Rows without a usable vector (null, empty, of another length,
    or with a null or non-finite component) take no part. Copies of a row are rows of their own
    among the results, but ask only once.
    """
    vectors, n = of_one_length(whole_vectors(table, scale).drop("label"), "search-vectors")
    queries = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            index, ids = BitSlicedIndex(matrix(rows["vector"])), rows["vec_id"].to_numpy()
            for query_id, query in zip(asked["vec_id"].to_pylist(), matrix(asked["vector"]), strict=True):
                own, scores = index.top(query, ids, k, query_id)
                found.append((np.full(len(own), query_id), own, scores))
        columns = map(np.concatenate, zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    best = in_blocks(vectors, n, queries, -(-n // every), meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
