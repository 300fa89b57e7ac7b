"""Minimax cuts against every possible partition, and shards of small tables."""

import itertools
import random
import zlib

import numpy as np

from stratus.llm import shards


def _largest(sizes, cuts):
    edges = [0, *cuts, len(sizes)]
    return max(sum(sizes[a:b]) for a, b in itertools.pairwise(edges))


def test_cuts_have_the_smallest_largest_shard():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([0, 1, 2, 5, 30]) for _ in range(rng.randrange(1, 9))]
        n = rng.randrange(1, 5)
        cuts = shards.minimax_cuts(np.array(sizes), n)
        assert len(cuts) == n - 1 and cuts == sorted(cuts)
        assert _largest(sizes, cuts) == min(_largest(sizes, c) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), n - 1))


def test_every_row_has_one_place(make_docs):
    rng = random.Random(4)
    texts = [None, "", "é"] + ["t" * rng.randrange(60) for _ in range(600)] + ["same"] * 150
    docs = make_docs(texts)
    rows = shards.balanced_shards(docs.unionByName(docs.limit(5)), 6).collect()
    assert len(rows) == len(texts) + 5
    by_text, by_shard, total = {}, {}, {}
    for r in rows:
        text = texts[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        by_text.setdefault(text, set()).add(r.shard)
        by_shard.setdefault(r.shard, []).append(r.slot)
        total[r.shard] = total.get(r.shard, 0) + r.size
    assert all(len(s) == 1 for s in by_text.values())
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert max(total.values()) <= sum(total.values()) / 6 + 800
    assert shards.balanced_shards(docs.limit(0), 6).count() == 0
