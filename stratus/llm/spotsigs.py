"""Document fingerprints by spot signatures.

A spot signature is a common word followed by a chain of the next content words.
The set of a text's signatures is its fingerprint: headlines, lists and menus
have few common words and count little, running prose counts much. In long
stretches without common words, as in other languages, code or tables, every word
begins a signature, so that no text is known by its beginning alone. Fingerprints
fall into partitions by set length, such that a set can only be alike enough to
sets of its own and the next partition. Only given pairs are compared here: there
is no search for similar fingerprints among all documents.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import id_and_text, mixed, slices, word_hashes

# Common words of English, French, German and Spanish.
ANCHORS = (
    "the a an of to in is it on at as are was were be been and or for with that this by from not but have has "
    "le la les un une des du de et est en que qui dans pour par sur au aux avec ne pas il elle "
    "der die das und ist von mit zu den dem ein eine nicht auch auf für im sich als er sie "
    "el los las una y se del por con para su al es lo como más"
).split()
CHAIN, STRETCH = 2, 10

_APART = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
_MULTIPLIERS = np.random.default_rng(12).integers(1, 2**63, CHAIN + 1, dtype=np.uint64) | np.uint64(1)


def _spots(common: np.ndarray) -> np.ndarray:
    """Where signatures begin in a text: at common words, and at all words of stretches of over STRETCH others.

    In a text without common words, what the signature of its start leaves out is enough.
    """
    edges = np.flatnonzero(np.concatenate([[True], common, [True]]))
    stretches = np.diff(edges)
    wide = stretches - 1 > (STRETCH if len(edges) > 2 else CHAIN)
    return np.flatnonzero(common | np.repeat(wide, stretches)[1:])


def spot_signatures(texts: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct 32-bit signatures of each text.

    The start of a text counts as a common word, so that only texts without any
    word have no signature. A chain ends early at the end of the text.
    """
    anchors = word_hashes(pa.array(ANCHORS))[0]
    words, starts = word_hashes(texts, _APART)
    common = np.isin(words, anchors)
    found = []
    for start, end in zip(starts, starts[1:], strict=False):
        own, spots = words[start:end], common[start:end]
        content = np.append(np.flatnonzero(~spots), [len(own)] * CHAIN)
        at = np.append(-1, _spots(spots)) if len(own) else np.empty(0, np.int64)
        padded = np.append(own, np.uint64(0))
        h = np.where(at < 0, np.uint64(1), padded[at]) * _MULTIPLIERS[0]
        first = np.searchsorted(content[: len(content) - CHAIN], at, "right")
        for k in range(CHAIN):
            h = (h ^ padded[content[first + k]]) * _MULTIPLIERS[k + 1]
        found.append(np.unique((mixed(h) >> np.uint64(32)).astype("<u4")))
    return found


def fingerprint(signatures: np.ndarray) -> str:
    """Text form of a signature set: the numbers in order, in base 64."""
    return base64.b64encode(signatures.tobytes()).decode()


def length_partition(n: int, least: float) -> int:
    """Sets that share ``least`` of their union lie in one partition or in two next to each other."""
    return int(math.log(max(1, n)) / -math.log(least))


def likeness(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 where their lengths rule out ``least``. Two empty sets are alike."""
    if len(a) == len(b) == 0:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)) or len(a) == 0 or len(b) == 0:
        return 0.0
    both = np.sort(np.concatenate([a, b]))
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(both) - common)


def _ranges(docs: DataFrame) -> tuple[np.ndarray, dict[int, int]]:
    """Bounds that part the ids into ranges, and for the largest id of each range the range above it.

    There are as many ranges as shuffle partitions. The range above the highest is the lowest.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = np.unique(np.array(docs.approxQuantile("doc_id", [k / n for k in range(1, n)], 0.1 / n), np.int64))
    at = _in_ranges(bounds)
    heads = sorted(tuple(r) for r in docs.select("doc_id").mapInArrow(at, "range int, doc_id long").groupBy("range").agg(F.max("doc_id")).collect())
    return bounds, {head: heads[(k + 1) % len(heads)][0] for k, (_, head) in enumerate(heads)}


def _in_ranges(bounds: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({"range": pa.array(np.searchsorted(bounds, ids, "right").astype(np.int32)), "doc_id": batch["doc_id"]})

    return run


def edited_fingerprints(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Fingerprints of all texts of ``docs`` (``doc_id``, ``text``), and how they react to an edit.

    The edited text has its last third replaced by as much of the beginning of the
    next document, in descending doc_id, the first following the last. Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next, n_signatures, length_partition``: near_edited and near_next are the
    likeness of the text's fingerprint to those of its edited text and of the next
    document. Fingerprints can only share ``least`` of their signatures when their
    length partitions are the same or next to each other. Null
    counts as empty. Rows that repeat a doc_id follow each other; rows without
    doc_id come last.
    """
    docs = id_and_text(docs).select(F.coalesce("doc_id", F.lit(-(2**63))).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    bounds, above = _ranges(docs)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row in its range, and the first row of a range also behind the last of the range above."""
        heads = pa.array(above, pa.int64())
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            own = np.searchsorted(bounds, ids, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(np.zeros(len(ids), bool))], names=["doc_id", "text", "range", "follows"])
            guests = batch.filter(pc.is_in(batch["doc_id"], heads))
            to = [above[k] for k in guests["doc_id"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*guests.columns, pa.array(to, pa.int32()), pa.array([True] * len(to), pa.bool_())], names=["doc_id", "text", "range", "follows"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for part in slices(batch, "text"):
                if last is not None:
                    part = pa.Table.from_batches([last, part]).combine_chunks().to_batches()[0]
                last = part.slice(part.num_rows - 1)
                yield _compared(part, least)

    dealt = docs.mapInArrow(deal, "doc_id long, text string, range int, follows boolean")
    ordered = dealt.repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "follows", F.desc("doc_id"), "text")
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_signatures long, length_partition int"
    return ordered.mapInArrow(compare, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def _compared(rows: pa.RecordBatch, least: float) -> pa.RecordBatch:
    """The result of every row but the last, each with the row after it as the next document."""
    texts, signatures = rows["text"].to_pylist(), spot_signatures(rows["text"])
    keep = np.flatnonzero(~rows["follows"].to_numpy(zero_copy_only=False)[:-1])
    edited = []
    for k in keep:
        third = len(texts[k]) // 3
        edited.append(texts[k][: len(texts[k]) - third] + texts[k + 1][:third])
    edited_signatures = spot_signatures(pa.array(edited, pa.string()))
    return pa.RecordBatch.from_pydict({
        "doc_id": rows["doc_id"].take(pa.array(keep)),
        "n_chars": pa.array([len(texts[k]) for k in keep], pa.int64()),
        "edited_sha256": pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
        "fingerprint": pa.array([fingerprint(signatures[k]) for k in keep], pa.string()),
        "edited_fingerprint": pa.array(map(fingerprint, edited_signatures), pa.string()),
        "near_edited": pa.array([likeness(signatures[k], e) for k, e in zip(keep, edited_signatures, strict=True)], pa.float64()),
        "near_next": pa.array([likeness(signatures[k], signatures[k + 1]) for k in keep], pa.float64()),
        "n_signatures": pa.array([len(signatures[k]) for k in keep], pa.int64()),
        "length_partition": pa.array([length_partition(len(signatures[k]), least) for k in keep], pa.int32()),
    })
