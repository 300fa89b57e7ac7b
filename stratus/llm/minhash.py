"""Near-duplicate documents by circulant MinHash.

Two permutations give every signature coordinate. The first scatters a
document's shingles over ``UNIVERSE`` places; the second ranks the places, and
coordinate k reads the ranks shifted k places round. The coordinates are cut
into bands; documents that agree on a whole band are candidates, and their full
shingle sets decide.

A bucket of n documents never gives n * n pairs. Each bucket first links its
members to its smallest one, which joins most copies. Only members that are then
still in another component than the bucket's largest one look for others, by their rarest
shingles: sets that are alike enough share one among the first few of either, while
pages that only share a template don't, however many there are. Those found are
compared shingle by shingle. This happens in blocks of bounded size. Members of buckets
larger than a block are first dealt anew by their rarest shingles, so that only
those meet that can be alike. A block returns no pairs of documents, only the
components that it joins, each once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.text import id_and_text, map_texts, mixed, shingle_hashes, slices, word_hashes
from stratus.operators.identity import connected_components
from stratus.session import written

UNIVERSE = 1 << 20
ROWS, BANDS = 6, 40
BLOCK, BLOCK_BYTES = 2000, 8 << 20
SLOTS = 1 << 16  # counters for how often shingles occur

SETS = "doc_id long, n_bytes long, n_shingles long, set_id binary, buckets array<long>"


@cache
def _shifted_ranks() -> np.ndarray:
    """Row p: the ranks that a shingle at place p gives to each coordinate."""
    ranks = np.random.default_rng(7).permutation(UNIVERSE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.append(ranks, ranks[: ROWS * BANDS]), ROWS * BANDS)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The coordinates of a non-empty set of shingle hashes."""
    places = (shingles * np.uint64(0xD1342543DE82EF95)) >> np.uint64(44)
    least = np.full(ROWS * BANDS, UNIVERSE, np.uint32)
    for start in range(0, len(places), 4096):
        np.minimum(least, _shifted_ranks()[places[start : start + 4096].astype(np.int64)].min(axis=0), out=least)
    return least


def band_buckets(coordinates: np.ndarray) -> np.ndarray:
    """A 64-bit bucket for each band; its last 6 bits are the band's number."""
    rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
    h = np.zeros(BANDS, np.uint64)
    for k in range(ROWS):
        h = mixed(h + rows[:, k] + np.uint64(k + 1))
    return ((h & ~np.uint64(63)) | np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size of its text, the size and identity of its shingle set, and its buckets."""

    def of(part: pa.RecordBatch) -> pa.RecordBatch:
        words, starts = word_hashes(part["text"])
        counts, ids, buckets = [], [], []
        for start, end in zip(starts, starts[1:], strict=False):
            shingles = np.unique(shingle_hashes(words[start:end], size))
            counts.append(len(shingles))
            ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            buckets.append(band_buckets(signature(shingles)) if len(shingles) else [])
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pc.binary_length(part["text"]).cast(pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))],
            names=["doc_id", "n_bytes", "n_shingles", "set_id", "buckets"],
        )

    return map_texts(id_and_text(docs), of, SETS)


def confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full shingle sets share at least ``percent`` in a hundred of their union."""

    def alike(part: pa.RecordBatch) -> pa.RecordBatch:
        (a, a_starts), (b, b_starts) = word_hashes(part["src_text"]), word_hashes(part["dst_text"])
        keep = []
        for k in range(part.num_rows):
            x = np.unique(shingle_hashes(a[a_starts[k] : a_starts[k + 1]], size))
            y = np.unique(shingle_hashes(b[b_starts[k] : b_starts[k + 1]], size))
            both = np.sort(np.concatenate([x, y]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= percent * (len(both) - common))
        return part.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    text = docs.select("doc_id", "text")
    both = pairs.join(text.toDF("dst", "dst_text"), "dst").join(text.toDF("src", "src_text"), "src")
    return map_texts(both.select("src", "dst", "src_text", "dst_text"), alike, "src long, dst long", "src_text")


def early_and_listed(n: int | np.ndarray, percent: int) -> tuple[int, int] | tuple[np.ndarray, np.ndarray]:
    """How many of their rarest shingles sets of ``n`` meet by, as the smaller and as the larger one of a pair.

    Two sets that share ``percent`` in a hundred of their union have so many shingles in
    common that the first ones of both, in the same order, can't all differ.
    """
    return n + 1 + -2 * percent * n // (100 + percent), n + 1 + -percent * n // 100


def joined_labels(sets: list[np.ndarray], labels: np.ndarray, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of labels that alike sets join, each label taken in at most once.

    Every set of ``asks`` is compared with those that its rarest shingles lead to.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, labels, asks = [sets[k] for k in order], labels[order], asks[order]
    counts = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts, owner = np.append(0, np.cumsum(counts)), np.repeat(np.arange(len(sets)), counts)
    by_rarity = np.lexsort((numbers, np.bincount(numbers)[numbers], owner))
    rare, place = numbers[by_rarity], np.arange(len(numbers)) - starts[owner]
    early, listed = early_and_listed(counts, percent)

    def index(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sets that have each shingle among their ``first`` ones, and where those of a shingle start."""
        own = np.flatnonzero(place < first[owner])
        own = own[np.argsort(rare[own], kind="stable")]
        return owner[own], np.searchsorted(rare[own], np.arange(len(numbers) + 1))

    among_early, among_listed = index(early), index(listed)
    led_to = lambda k, first, to: [to[0][to[1][t] : to[1][t + 1]] for t in rare[starts[k] : starts[k] + first[k]]]
    marked, found = np.zeros(len(numbers), bool), []
    for k in np.flatnonzero(asks):
        low, high = np.searchsorted(100 * counts, percent * counts[k]), np.searchsorted(percent * counts, 100 * counts[k], "right")
        if (labels[low:high] == labels[k]).all():
            continue
        near = np.zeros(len(sets), bool)
        near[np.concatenate(led_to(k, early, among_listed) + led_to(k, listed, among_early))] = True
        others = low + np.flatnonzero(near[low:high] & (labels[low:high] != labels[k]))
        if len(others) == 0:
            continue
        marked[numbers[starts[k] : starts[k + 1]]] = True
        if 8 * len(others) > high - low:
            common = np.add.reduceat(marked[numbers[starts[low] : starts[high]]], starts[low:high] - starts[low], dtype=np.int64)[others - low]
        else:
            common = np.array([np.count_nonzero(marked[numbers[starts[o] : starts[o + 1]]]) for o in others])
        marked[numbers[starts[k] : starts[k + 1]]] = False
        alike = 100 * common >= percent * (counts[k] + counts[others] - common)
        for other in np.unique(labels[others[alike]]):
            found.append((int(labels[k]), int(other)))
            labels[labels == other] = labels[k]
    return found


def _joined_components(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``src, dst``: components with alike documents in one bucket.

    ``members``: bucket, id, n_bytes, component, and ``apart``, true outside the
    bucket's largest component. The members apart are dealt into rows and all members
    into columns, so that a task holds two blocks of bounded size.
    """
    blocks = lambda n, n_bytes: F.ceil(F.greatest(n / BLOCK, n_bytes / BLOCK_BYTES, F.lit(1))).cast("int")
    counts = members.groupBy("bucket").agg(
        blocks(F.count_if("apart"), F.sum(F.when(F.col("apart"), F.col("n_bytes")))).alias("rows"), blocks(F.count("*"), F.sum("n_bytes")).alias("columns")
    )
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    as_asking = F.when(F.col("apart"), F.transform(every("columns"), lambda c: cell(own("rows"), c))).otherwise(F.array().cast("array<struct<row:int,column:int>>"))
    as_other = F.transform(every("rows"), lambda r: cell(r, own("columns")))
    dealt = members.join(counts, "bucket").select(
        "bucket", "id", "component", "apart", own("rows").alias("own_row"), F.explode(F.array_union(as_asking, as_other)).alias("cell")
    ).select("bucket", "cell.row", "cell.column", "id", "component", (F.col("apart") & (F.col("own_row") == F.col("cell.row"))).alias("asks"))

    def compare(cell: pa.Table) -> pa.Table:
        sets = []
        for batch in cell.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                words, starts = word_hashes(part["text"])
                sets += [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(starts, starts[1:], strict=False)]
        found = joined_labels(sets, cell["component"].to_numpy().copy(), cell["asks"].to_numpy(), percent)
        return pa.table({"src": pa.array([a for a, _ in found], pa.int64()), "dst": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(texts.select(F.col("doc_id").alias("id"), "text"), "id").groupBy("bucket", "row", "column").applyInArrow(compare, "src long, dst long")


def _sets_of(part: pa.RecordBatch, size: int) -> list[np.ndarray]:
    words, starts = word_hashes(part["text"])
    return [np.unique(shingle_hashes(words[a:b], size)) for a, b in zip(starts, starts[1:], strict=False)]


def rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, n_bytes, bucket, early``: the rarest shingles of each document, by which alike ones meet.

    They are those of :func:`early_and_listed`, in the order of how often shingles with
    the same last bits occur in ``texts``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                for shingles in _sets_of(part, size):
                    total += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": pa.array(seen), "n": pa.array(total[seen])})

    often = np.zeros(SLOTS, np.int64)
    for row in texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect():  # SLOTS rows at most
        often[row.slot] = row.n
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def first(part: pa.RecordBatch) -> pa.RecordBatch:
        rare, early = [], []
        for shingles in _sets_of(part, size):
            order = np.lexsort((shingles, shared.value[(shingles % np.uint64(SLOTS)).astype(np.int64)]))
            n_early, n_listed = early_and_listed(len(shingles), percent)
            rare.append(shingles[order[:n_listed]].view(np.int64))
            early.append(n_early)
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pc.binary_length(part["text"]).cast(pa.int64()), pa.array(rare, pa.list_(pa.int64())), pa.array(early, pa.int64())], names=["id", "n_bytes", "rare", "n_early"]
        )

    listed = map_texts(texts.select("doc_id", "text"), first, "id long, n_bytes long, rare array<long>, n_early long")
    return listed.select("id", "n_bytes", "n_early", F.posexplode("rare").alias("at", "bucket")).select("id", "n_bytes", "bucket", (F.col("at") < F.col("n_early")).alias("early"))


def _meeting(placed: DataFrame) -> DataFrame:
    """Members (``bucket, id, component``, and more) of buckets with several components; ``apart`` outside the largest one."""
    largest = placed.groupBy("bucket", "component").count().groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("n")
    ).where("n > 1").drop("n")
    return placed.join(largest, "bucket").withColumn("apart", F.col("component") != F.col("main")).drop("main")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked when the sets of their ``size``-word shingles share at
    least ``percent`` in a hundred of their union; a component is what links reach,
    named by its smallest doc_id, whose document is kept. Fewer words than ``size``
    make one shingle. Null, empty and blank texts have no shingles and are linked
    with nothing. Rows that repeat a doc_id and its text stay and share a component.
    A row without doc_id is kept and has no component.
    """
    docs = id_and_text(docs)
    sets = written(shingle_sets(docs, size), "shingle-sets")
    groups = written(
        sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first")), "set-groups"
    )
    firsts = sets.join(groups.select(F.col("first").alias("doc_id"), "set_id"), ["doc_id", "set_id"], "left_semi").dropDuplicates(["doc_id"])
    in_buckets = firsts.select(F.col("doc_id").alias("id"), F.explode("buckets").alias("bucket"))
    hubs = in_buckets.groupBy("bucket").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").drop("last")
    shared = written(in_buckets.join(hubs, "bucket").where("id <> hub"), "buckets")

    candidates = shared.select(F.col("id").alias("doc_id")).unionByName(shared.select(F.col("hub").alias("doc_id"))).distinct()
    texts = written(docs.join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    stars = shared.select(F.col("hub").alias("src"), F.col("id").alias("dst")).distinct()
    links = written(confirmed(stars, texts, size, percent), "links")
    ids = groups.select(F.col("first").alias("id"))
    found = written(connected_components(ids, links), "components")

    mixed = _meeting(shared.join(found, "id")).join(firsts.select(F.col("doc_id").alias("id"), "n_bytes"), "id")
    mixed = written(mixed.join(mixed.groupBy("bucket").agg((F.count("*") > BLOCK).alias("large")), "bucket"), "mixed-buckets")
    crowded = mixed.where("large").select(F.col("id").alias("doc_id")).distinct()
    rare = written(rare_shingles(texts.join(crowded, "doc_id", "left_semi"), size, percent).join(found, "id"), "rare-shingles")
    useful = rare.groupBy("bucket").agg(F.bool_or("early").alias("any"), F.min("component").alias("a"), F.max("component").alias("b")).where("any AND a < b")
    dealt_anew = _meeting(rare.join(useful.select("bucket"), "bucket", "left_semi"))
    columns = ["bucket", "id", "n_bytes", "component", "apart"]
    members = written(mixed.where("NOT large").select(columns).unionByName(dealt_anew.select(columns)), "apart")
    joined = written(_joined_components(members, texts, size, percent), "joined")
    ends = joined.select(F.col("src").alias("id")).unionByName(joined.select(F.col("dst").alias("id")))
    moved = connected_components(ends, joined).toDF("component", "whole").where("component <> whole")

    component = groups.join(found.withColumnRenamed("id", "first"), "first").join(moved, "component", "left").select(
        "set_id", F.coalesce("whole", "component").alias("component")
    )
    return sets.join(component, "set_id", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.coalesce("component", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def deduplicated(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near copies, with all their columns.

    Rows that repeat both doc_id and text, null included, count as one.
    """
    dropped = near_duplicates(docs, size, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)
