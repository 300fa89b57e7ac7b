"""Near-duplicate groups against all pairs of small made-up documents."""

import random
import re
from collections import defaultdict

import numpy as np

from stratus.llm import minhash


def _groups(texts, size=4, percent=80):
    sets = []
    for t in texts:
        w = [x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in range(len(texts))}


def _texts():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    base = [rng.choices(words, k=120) for _ in range(12)]
    texts = [" ".join(b) for b in base]
    for _ in range(150):  # many edits of few originals: chains, near misses and copies
        copy = list(rng.choice(base[:4]))
        for _ in range(rng.randrange(0, 7)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [*texts, None, "", " \n", "One", "one\t", "one two", "a b c d", "A b  c d", "x " * 30000, "x " * 5000]


def test_groups_match_all_pairs(make_docs):
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make_docs(texts), size=4).collect()}
    assert got == _groups(texts)


def test_blocks_give_the_same_groups(make_docs, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 7)
    texts = _texts()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make_docs(texts), size=4).collect()}
    assert got == _groups(texts)


def test_empty_table_and_rows_without_id(spark, make_docs):
    assert minhash.near_duplicates(make_docs([]).limit(0)).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "A B")], "doc_id long, text string")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


def test_signatures_estimate_likeness():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (800, 100, 100))
    x, y = minhash.signature(np.append(shared, a)), minhash.signature(np.append(shared, b))
    assert abs((x == y).mean() - 0.8) < 0.1


def _pages(n):
    """Made-up pages: 70 % template, the rest their own, some of them near copies of another."""
    rng = random.Random(8)
    template = [f"t{k}" for k in range(210)]
    pages = [template + [f"p{k}w{j}" for j in range(60)] for k in range(n)]
    pages += [[*p[:250], "x", *p[251:]] for p in pages[: n // 15]]
    rng.shuffle(pages)
    return [" ".join(p) for p in pages]


def test_crowded_buckets_are_dealt_anew(make_docs, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 50)
    texts, met, compare = _pages(300), [], minhash._joined_components
    monkeypatch.setattr(minhash, "_joined_components", lambda members, *rest: met.append(members.count()) or compare(members, *rest))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make_docs(texts), size=4).collect()}
    assert got == _groups(texts)
    assert met[0] <= 20 * len(texts)


def test_pages_of_one_template_are_hardly_compared(monkeypatch):
    compared, count = [], np.count_nonzero
    monkeypatch.setattr(np, "count_nonzero", lambda x: compared.append(1) or count(x))
    for n in (200, 800):
        sets = [np.unique([hash(tuple(w[i : i + 4])) & (1 << 62) - 1 for i in range(len(w) - 3)]) for w in map(str.split, _pages(n))]
        compared.clear()
        joined = minhash.joined_labels(sets, np.arange(len(sets)), np.ones(len(sets), bool), 80)
        assert len(joined) == n // 15 and len(compared) <= len(sets)


def test_alike_sets_meet_by_a_rare_shingle(make_docs):
    texts = [t for t in _texts() if t and t.strip()]
    rows = minhash.rare_shingles(make_docs(texts), 4, 80).collect()
    listed, early = defaultdict(set), defaultdict(set)
    for r in rows:
        listed[r.id].add(r.bucket)
        if r.early:
            early[r.id].add(r.bucket)
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))})
    for a in range(len(texts)):
        for b in range(len(texts)):
            if len(sets[a]) <= len(sets[b]) and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                assert early[a] & listed[b]
