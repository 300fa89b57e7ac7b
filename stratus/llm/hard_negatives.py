"""Hard negatives for contrastive training, found through summaries of vector segments.

Every vector is cut into segments, and of each segment only the mean and the deviation
are looked at first. For two vectors the products of the means give the middle of a range
that their inner product lies in, and the products of the deviations how far it reaches to
either side. Rows whose range misses what an anchor looks for are dropped; for the others
the segments are cut finer, and only what is left then is scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.vectors import in_blocks, matrix, of_one_length, whole_vectors
from stratus.session import written

SEGMENTS = (16, 4)  # components in a segment, coarse to fine
LABELS = "anchor_id long, positive_id long, positive_score long"


class SegmentSummaries:
    """Means and deviations of the segments of each row of ``vectors``, at every level of ``SEGMENTS``."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.levels = [self.summary(vectors, length) for length in SEGMENTS]

    @staticmethod
    def summary(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Per segment its mean and deviation, scaled so that plain inner products of them bound those of the vectors."""
        starts = np.arange(0, vectors.shape[1], length)
        lengths = np.diff(np.append(starts, vectors.shape[1]))
        means = np.add.reduceat(vectors, starts, axis=1) / lengths
        apart = np.add.reduceat((vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1)
        return means * np.sqrt(lengths), np.sqrt(apart)

    def scores_between(self, rows: np.ndarray, anchor: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` whose inner product with ``anchor`` lies between ``low`` and ``high``, and their products."""
        for length, (means, deviations) in zip(SEGMENTS, self.levels, strict=True):
            mean, deviation = self.summary(anchor[None], length)
            middle, reach = means[rows] @ mean[0], deviations[rows] @ deviation[0]
            slack = 1 + 1e-9 * (np.abs(middle) + reach)  # the bounds are rounded, the scores are not
            rows = rows[(middle + reach + slack >= low) & (middle - reach - slack <= high)]
        scores = self.vectors[rows] @ anchor
        inside = (scores >= low) & (scores <= high)
        return rows[inside], scores[inside]

    def highest(self, rows: np.ndarray, anchor: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` of ``rows`` with the highest inner products, ties by id, and their products."""
        low = -np.inf
        if len(rows) > k:  # the rows that look best tell what the others have to reach
            means, deviations = self.levels[0]
            mean, deviation = self.summary(anchor[None], SEGMENTS[0])
            likely = np.argpartition(-(means[rows] @ mean[0] + deviations[rows] @ deviation[0]), k - 1)[:k]
            low = (self.vectors[rows[likely]] @ anchor).min()
        rows, scores = self.scores_between(rows, anchor, low, np.inf)
        first = np.lexsort((ids[rows], -scores))[:k]
        return rows[first], scores[first]


def _table(found: list[tuple[int, ...]], names: list[str]) -> pa.Table:
    columns = zip(*found, strict=True) if found else [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def _best(found: DataFrame, keys: list[str], score: str, ties: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), ties)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    table: DataFrame, label: str = "label", every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Anchors are the rows whose ``vec_id`` is divisible by ``every``. The positives of an anchor
    are its first ``positives`` other rows of the same label, its hard negatives for each of them
    the first ``negatives`` rows of other labels that score at most as high as the positive and at
    least ``percent`` in a hundred of it. A score is the inner product of the vectors with floor(``scale`` * x)
    for each component x; higher ones come first, then smaller ids. ``label`` is an expression over the table.

    Rows without a label or a usable vector (null, empty, of another length, or with a null or
    non-finite component) take no part. An anchor without positives, or a positive without such
    negatives, gives no row. Copies of a row are rows of their own, but ask only once.
    """
    labelled = whole_vectors(table.withColumn("label", F.expr(label)), scale).where("label IS NOT NULL")
    vectors, n = of_one_length(labelled, "labelled-vectors")
    anchors = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"])

    def find_positives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            summaries = SegmentSummaries(matrix(rows["vector"]))
            for anchor, own, vector in zip(asked["vec_id"].to_pylist(), asked["label"].to_pylist(), matrix(asked["vector"]), strict=True):
                best, scores = summaries.highest(np.flatnonzero((labels == own) & (ids != anchor)), vector, ids, positives)
                found += [(anchor, int(ids[row]), int(score)) for row, score in zip(best, scores, strict=True)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    own = written(
        _best(in_blocks(vectors, n, anchors, -(-n // every), find_positives, LABELS), ["anchor_id"], "positive_score", "positive_id", positives), "positives"
    )
    pairs = own.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(pairs.withColumnRenamed("anchor_id", "vec_id"), "vec_id")

    def find_negatives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            summaries = SegmentSummaries(matrix(rows["vector"]))
            for anchor, own, pairs, vector in zip(
                asked["vec_id"].to_pylist(), asked["label"].to_pylist(), asked["positives"].to_pylist(), matrix(asked["vector"]), strict=True
            ):
                tops = [pair["positive_score"] for pair in pairs]
                near, scores = summaries.scores_between(np.flatnonzero(labels != own), vector, -(-percent * min(tops) // 100), max(tops))
                order = np.lexsort((ids[near], -scores))
                near, scores = ids[near[order]], scores[order]
                for pair in pairs:
                    top = pair["positive_score"]
                    first = np.flatnonzero((100 * scores >= percent * top) & (scores <= top))[:negatives]
                    found += [(anchor, pair["positive_id"], top, int(near[k]), int(scores[k])) for k in first]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    near = in_blocks(vectors, n, asking, -(-n // every), find_negatives, f"{LABELS}, negative_id long, negative_score long")
    return _best(near, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
