"""A quality classifier co-trained on two views of a document.

One classifier sees the text's characters, the other the page's metadata: source,
language and size. Both start from labelled documents. In every round each looks at
all documents and hands those it is sure of to the other, which learns from them too.
They are handed over as the means of a fixed number of groups, so that the whole
corpus has a say and what reaches the driver stays small. The outputs are calibrated on
labelled documents kept apart, added up as evidence, and applied to all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import map_texts, slices, texts_as_bytes, word_hashes

GRAMS = 2048  # hashed runs of three bytes in the text view
SOURCES, LANGS = 32, 16  # hashed values in the page view
GROUPS = 8  # groups of sources that sure documents of each label are handed over in
SURE = 3.0  # log-odds, 95 in 100

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_BYTES = np.arange(256)
# Kinds of bytes whose shares describe a text's layout; no byte is of two kinds.
_KINDS = [
    np.isin(_BYTES, np.frombuffer(kind, np.uint8))
    for kind in (b"\n", b" ", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b".,;:", b"!?", b"#*$%&|<>", b"=/\\_@(){}[]\"'")
] + [_BYTES > 127]
_KIND = sum((k + 1) * kind for k, kind in enumerate(_KINDS)).astype(np.int32)


def text_view(texts: pa.Array) -> np.ndarray:
    """Per text: how often each hashed run of three bytes occurs, damped and scaled to length 1; then how varied they and the words are, and the shares of kinds of characters."""
    data, starts = texts_as_bytes(texts)
    n = len(starts) - 1
    if len(data) < 3:
        return np.zeros((n, GRAMS + 3 + len(_KINDS)), np.float32)
    low = _LOWER[data]
    grams = ((low[:-2] * np.uint32(0x9E3779B1) + low[1:-1] * np.uint32(0x85EBCA6B) + low[2:] * np.uint32(0xC2B2AE35)) >> np.uint32(21)).astype(np.int32)
    owner = np.repeat(np.arange(n, dtype=np.int32), np.diff(starts))  # a few megabytes of text at a time
    whole = owner[:-2] == owner[2:]
    counts = np.sqrt(np.bincount((owner[:-2] * GRAMS + grams)[whole], minlength=n * GRAMS).reshape(n, GRAMS)).astype(np.float32)
    sizes = np.clip(np.diff(starts), 1, None)
    words, first = word_hashes(texts)
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])[: len(words)]))[first]
    varied = np.count_nonzero(counts, axis=1) / np.minimum(sizes, GRAMS), counts.max(axis=1) ** 2 / sizes, np.sqrt(np.diff(again) / np.clip(np.diff(first), 1, None))
    kinds = len(_KINDS) + 1
    shares = np.sqrt(np.bincount(owner * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds)[:, 1:] / sizes[:, None])
    return np.column_stack([counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1), *varied, shares]).astype(np.float32)


def _hashed(column: pa.Array, buckets: int) -> np.ndarray:
    return np.array([sum((k + 1) * b for k, b in enumerate((v or "").encode())) % buckets for v in column.to_pylist()], np.int64)


def page_view(part: pa.RecordBatch) -> np.ndarray:
    """Per document: its size, and its source and language (hashed)."""
    sizes = np.diff(texts_as_bytes(part["text"])[1])
    named = [np.eye(buckets)[_hashed(part[column], buckets)].reshape(-1, buckets) * 0.3 for column, buckets in (("source", SOURCES), ("lang", LANGS))]
    return np.column_stack([np.log1p(sizes) / 10, *named]).astype(np.float32)


@dataclass
class Logistic:
    """Logistic regression on standardised columns; ``slope`` and ``shift`` calibrate its log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * (((x - self.mean) * self.scale) @ self.weights[1:] + self.weights[0]) + self.shift


def _descend(x: np.ndarray, y: np.ndarray, counts: np.ndarray, decay: float, steps: int) -> np.ndarray:
    """Weights (the first for a constant) by gradient descent with momentum; row k stands for ``counts[k]`` documents."""
    x, part = np.column_stack([np.ones(len(x), np.float32), x]), (counts / counts.sum()).astype(np.float32)
    weights, speed = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    rate = 4 / max(1e-6, float(part @ (x**2).sum(axis=1)))
    for _ in range(steps):
        gap = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - y
        speed = 0.9 * speed - rate * 0.3 * (x.T @ (gap * part) + decay * np.append(0, weights[1:]))
        weights = (weights + speed).astype(np.float32)
    return weights


@dataclass
class Handed:
    """What one view was sure of, as the other view sees it: means of groups, their labels and sizes."""

    means: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, handed: Handed | None = None, say: float = 0.0) -> Logistic:
    """Learns from labelled rows and, with ``say`` times their weight, from what the other view handed over."""
    mean = x.mean(axis=0)
    scale = 1 / np.maximum(x.std(axis=0), 0.1)
    counts = np.ones(len(x))
    if handed is not None and len(handed.sizes):
        # either label keeps the share that it has among labelled documents, however sure the other view is of one
        shares = np.array([(y == label).mean() / handed.sizes[handed.labels == label].sum() for label in handed.labels])
        counts = np.append(counts, say * len(x) * shares * handed.sizes)
        x, y = np.concatenate([x, handed.means]), np.append(y, handed.labels)
    return Logistic(mean, scale, _descend(((x - mean) * scale).astype(np.float32), y, counts, 0.001, 300))


def calibrate(model: Logistic, x: np.ndarray, y: np.ndarray) -> None:
    """Fits slope and shift so that the odds of held-out documents mean what they say."""
    raw = model.odds(x)
    spread = max(float(raw.std()), 1e-3)
    shift, slope = _descend((raw / spread)[:, None].astype(np.float32), y, np.ones(len(y)), 0.001, 400)
    model.slope, model.shift = max(float(slope) / spread, 0.0), float(shift)


@dataclass
class Views:
    """The two calibrated classifiers and the log-odds of a good document before looking at it."""

    text: Logistic | None
    page: Logistic | None
    prior: float

    def scores(self, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by the text view, the page view and both."""
        if self.text is None:
            share = np.full(part.num_rows, 1 / (1 + math.exp(-self.prior)))
            return share, share, share
        text, page = self.text.odds(text_view(part["text"])), self.page.odds(page_view(part))
        return tuple(1 / (1 + np.exp(-np.clip(v, -30, 30))) for v in (text, page, text + page - self.prior))


Exchange = Callable[[Views], tuple[Handed, Handed]]


def cotrain(views: tuple[np.ndarray, np.ndarray], y: np.ndarray, exchange: Exchange, rounds: int, say: float) -> Views:
    """Trains on labelled ``views``; in each round ``exchange`` tells what either of the models so far is sure of."""
    good = float(np.clip(y.mean() if len(y) else 1.0, 1e-3, 1 - 1e-3))
    prior = math.log(good / (1 - good))
    if len(y) < 10 or len(np.unique(y)) < 2:
        return Views(None, None, prior)
    apart = np.arange(len(y)) % 4 == 0
    if len(np.unique(y[apart])) < 2 or len(np.unique(y[~apart])) < 2:
        apart = np.zeros(len(y), bool)
    held = apart if apart.any() else ~apart
    handed: tuple[Handed | None, Handed | None] = (None, None)
    for left in range(rounds, -1, -1):
        models = [fit(v[~apart], y[~apart], other, say) for v, other in zip(views, handed, strict=True)]
        for model, view in zip(models, views, strict=True):
            calibrate(model, view[held], y[held])
        if left:
            handed = exchange(Views(*models, prior))
    return Views(*models, prior)


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *[F.col(c).cast("string").alias(c) for c in ("text", "source", "lang")])


def _surest(docs: DataFrame, models: Views) -> tuple[Handed, Handed]:
    """What the page view hands to the text view, and the other way round, from all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(models)
    widths = [len(models.text.mean), len(models.page.mean)]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((2 * GROUPS, width + 1)) for width in widths]
        for batch in batches:
            for part in slices(batch, "text"):
                views = text_view(part["text"]), page_view(part)
                odds = shared.value.text.odds(views[0]), shared.value.page.odds(views[1])
                group = _hashed(part["source"], GROUPS)
                for taker, total in enumerate(totals):
                    sure = np.abs(odds[1 - taker]) > SURE
                    own = np.eye(2 * GROUPS, dtype=np.float32)[(group + GROUPS * (odds[1 - taker] > 0))[sure]]
                    total += own.T @ np.column_stack([views[taker][sure], np.ones(sure.sum(), np.float32)])
        for taker, total in enumerate(totals):
            group, column = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"taker": np.full(len(group), taker), "group": group, "column": column, "total": total[group, column]})

    sums = docs.mapInArrow(gather, "taker long, group long, column long, total double").groupBy("taker", "group", "column").agg(F.sum("total").alias("total"))
    found, handed = sums.toArrow().to_pydict(), []  # a number for each group and feature
    for taker, width in enumerate(widths):
        total, own = np.zeros((2 * GROUPS, width + 1)), np.array(found["taker"], int) == taker
        total[np.array(found["group"], int)[own], np.array(found["column"], int)[own]] = np.array(found["total"])[own]
        some = np.flatnonzero(total[:, width])
        handed.append(Handed(total[some, :width] / total[some, width:], (some >= GROUPS).astype(np.float32), total[some, width]))
    return handed[0], handed[1]


def trained(docs: DataFrame, labels: DataFrame, labelled: int = 4000, rounds: int = 3, say: float = 0.5) -> Views:
    """Both classifiers, trained on up to ``labelled`` labelled documents, chosen by a hash of their id, and co-trained on all.

    ``labels``: ``doc_id, quality`` (1 good, 0 bad); null labels are ignored. What a view
    learns from the other weighs ``say`` times as much as the labelled documents.
    """
    marks = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id IS NOT NULL").distinct().join(marks, "doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)

    def views(part: pa.RecordBatch) -> pa.RecordBatch:
        text, page = text_view(part["text"]).astype(np.float16), page_view(part)
        packed = [pa.array([row.tobytes() for row in v], pa.binary()) for v in (text, page)]
        return pa.RecordBatch.from_arrays([part["doc_id"], *packed, part["quality"]], names=["doc_id", "text_view", "page_view", "quality"])

    sample = _columns(docs).join(F.broadcast(chosen), "doc_id")  # at most ``labelled`` rows
    table = map_texts(sample, views, "doc_id long, text_view binary, page_view binary, quality int").toArrow().sort_by("doc_id")
    y = np.array([int(q > 0) for q in table["quality"].to_pylist()], np.float32)
    matrix = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind).astype(np.float32).reshape(len(y), -1) if len(y) else np.empty((0, 1), np.float32)
    every = _columns(docs)
    return cotrain((matrix("text_view", np.float16), matrix("page_view", np.float32)), y, lambda models: _surest(every, models), rounds, say)


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5, **training) -> DataFrame:
    """``doc_id, text_score, page_score, score, kept`` for every row of ``docs`` (``doc_id``, ``text``, ``source``, ``lang``).

    ``score``: the probability of good quality by both views; ``kept`` where it is at
    least ``least``. Null columns count as empty. With labels of one kind only, or
    fewer than ten, every document gets their share of good ones. Equal rows get
    equal results. ``training`` goes to :func:`trained`.
    """
    views = docs.sparkSession.sparkContext.broadcast(trained(docs, labels, **training))

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        text, page, both = views.value.scores(part)
        return pa.RecordBatch.from_arrays([part["doc_id"], *[pa.array(v.astype(float)) for v in (text, page, both)]], names=["doc_id", "text_score", "page_score", "score"])

    scored = map_texts(_columns(docs), score, "doc_id long, text_score double, page_score double, score double")
    return scored.withColumn("kept", F.col("score") >= least)


def passing(docs: DataFrame, labels: DataFrame, least: float = 0.5, **training) -> DataFrame:
    """The rows of ``docs`` that :func:`quality_scores` keeps, with all their columns."""
    views = docs.sparkSession.sparkContext.broadcast(trained(docs, labels, **training))
    return map_texts(docs, lambda part: part.filter(pa.array(views.value.scores(part)[2] >= least)), docs.schema)
