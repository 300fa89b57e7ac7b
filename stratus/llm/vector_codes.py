"""Short codes for vectors: product quantisation with exact nearest-entry search after Orchard.

Vectors are cut into parts, and every part is named by the nearest entry of a codebook.
The search starts at some entry and walks its list of all entries, the nearest to it first.
As soon as a better entry turns up, it goes on in that entry's list. What was looked at once
is marked and not measured again, and a list ends where its entries lie beyond twice the
distance to the current one, since none of them can be nearer to the part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.vectors import matrix, of_one_length, whole_vectors
from stratus.session import written

STRIDE = 16  # entries of a list measured at once
AT_ONCE = 4096  # vectors searched side by side


class Codebook:
    """Entries (whole numbers) with the list of all entries that each of them keeps, the nearest first."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        between = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.lists, axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and its squared distance; ties go to the first entry."""
        current = np.zeros(len(parts), np.int64)
        best = ((parts - self.entries[0]) ** 2).sum(axis=1)
        seen = np.zeros((len(parts), len(self.entries)), bool)
        place = np.zeros(len(parts), np.int64)
        active = np.arange(len(parts))
        while len(active):
            at = place[active, None] + np.arange(STRIDE)
            inside = at < len(self.entries)
            at = np.where(inside, at, 0)
            listed = self.lists[current[active, None], at]
            inside &= self.between[current[active, None], at] <= 4 * best[active, None]
            who, which = np.nonzero(inside & ~seen[active[:, None], listed])
            entry = listed[who, which]
            seen[active[who], entry] = True
            distance = np.full(listed.shape, np.iinfo(np.int64).max)
            distance[who, which] = ((parts[active[who]] - self.entries[entry]) ** 2).sum(axis=1)
            least = distance.min(axis=1)
            first = np.where(distance == least[:, None], listed, len(self.entries)).min(axis=1)
            better = (least < best[active]) | (least == best[active]) & (first < current[active])
            moved = active[better]
            current[moved], best[moved], place[moved] = first[better], least[better], 0
            place[active[~better]] += STRIDE
            active = active[better | inside.all(axis=1)]
        return current, best


def coded(codebooks: list[Codebook], vectors: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray], list[np.ndarray], list[np.ndarray]]]:
    """For runs of rows: which rows, their parts, and the entry and squared distance of each part."""
    for start in range(0, len(vectors), AT_ONCE):
        rows = slice(start, start + AT_ONCE)
        parts = np.array_split(vectors[rows], len(codebooks), axis=1)
        found = [book.nearest(part) for book, part in zip(codebooks, parts, strict=True)]
        yield rows, parts, [entry for entry, _ in found], [distance for _, distance in found]


def _moved(vectors: DataFrame, entries: list[np.ndarray]) -> list[np.ndarray]:
    """Every entry as the mean, rounded down, of the parts nearest to it; entries without parts stay."""
    width = max(e.shape[1] for e in entries)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(e) for e in entries]
        total = np.zeros((len(entries), len(entries[0]), width + 1), np.int64)
        for batch in batches:
            for _, parts, nearest, _ in coded(codebooks, matrix(batch["vector"])):
                for p, (part, entry) in enumerate(zip(parts, nearest, strict=True)):
                    np.add.at(total[p], (entry[:, None], np.arange(part.shape[1])), part)
                    total[p, :, width] += np.bincount(entry, minlength=len(total[p]))
        part, entry = np.nonzero(total[:, :, width])
        yield pa.RecordBatch.from_pydict({"part": part, "entry": entry, "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    merged = vectors.select("vector").mapInArrow(sums, "part long, entry long, sums array<long>").groupBy("part", "entry")
    moved = [e.copy() for e in entries]
    for part, entry, *total, n in merged.agg(*[F.sum(F.col("sums")[k]) for k in range(width + 1)]).collect():  # one row an entry at most
        moved[part][entry] = np.array(total[: moved[part].shape[1]]) // n
    return moved


def vector_codes(table: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` for every row with a usable vector.

    Components count as floor(``scale`` * x). The codebook of each of the ``parts`` starts as that part
    of the ``entries`` smallest ids' vectors (all, if there are fewer) and is then moved ``rounds`` times to
    the means of the parts nearest to its entries. ``code`` names the nearest entries in two hex digits each,
    ``error`` is the sum of the squared distances to them and ``label_error`` its sum over all rows of the
    same label, rows without one together. ``codebooks_sha256`` identifies the codebooks.

    Rows whose vector is null, empty, of another length or holds a null or non-finite component are left
    out. Rows that repeat an id are coded each.
    """
    if entries > 256:
        raise ValueError("a code has two hex digits for each part, which name 256 entries at most")
    vectors, n = of_one_length(whole_vectors(table, scale), "whole-vectors")
    first = vectors.orderBy("vec_id", "vector").limit(entries).collect()
    books = np.array_split(np.array([row.vector for row in first], np.int64).reshape(len(first), len(first[0].vector) if first else 0), parts, axis=1)
    for _ in range(rounds if n else 0):
        books = _moved(vectors, books)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codebooks = [Codebook(e) for e in books]
        for batch in batches:
            for rows, _, nearest, distances in coded(codebooks, matrix(batch["vector"])):
                names = np.stack(nearest, axis=1).astype(np.uint8)
                own = batch.slice(rows.start, AT_ONCE)
                codes = [name.tobytes().hex() for name in names]
                yield pa.RecordBatch.from_arrays([own["vec_id"], own["label"], pa.array(codes, pa.string()), pa.array(sum(distances))], names=["vec_id", "label", "code", "error"])

    codes = written(vectors.mapInArrow(encode, "vec_id long, label long, code string, error long"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
