"""Repetition rules against plain loops over small made-up texts."""

import random
import re
import tracemalloc

import numpy as np

from stratus.llm import repetition


def _expected(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i : i + 8]) for i in range(len(w) - 7)]
    twice = {x for x in windows if windows.count(x) > 1}
    covered = {i + k for i, x in enumerate(windows) if x in twice for k in range(8)}
    longest = 0
    for a in range(len(w)):
        for b in range(a):
            n = 0
            while a + n < len(w) and w[a + n] == w[b + n]:
                n += 1
            longest = max(longest, n)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), longest if longest >= 8 else 0, failed)


def test_measures_match_plain_loops(make_docs):
    rng = random.Random(3)
    words = ["ab", "Cé", "d#", "é€", "x", "<y>", "zz"]
    texts = [None, "", " \n ", "a", "x " * 40, "one two\none two\n\n\none two ", "a b c d e f g h i A b c d e f g h i " * 2, "a b c d e f g h A B c d e f g h"]
    for _ in range(60):
        w = rng.choices(words, k=rng.randrange(1, 60))
        cut = rng.randrange(len(w))
        texts.append(" ".join(w + ["\n"] + w[cut : cut + rng.randrange(30)] + rng.choices(words, k=20)))
    got = {r.doc_id: tuple(r)[1:-1] for r in repetition.repetition_rules(make_docs(texts)).collect()}
    assert got == {k: _expected(t) for k, t in enumerate(texts)}


def test_rules_reject_repetition_and_keep_columns(make_docs):
    clean = " ".join(f"w{k}" for k in range(500))
    docs = make_docs([clean, clean + " " + clean, None, clean + " " + " ".join(f"w{k}" for k in range(40))])
    kept = repetition.passing(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 3]
    assert repetition.repetition_rules(docs.limit(0)).count() == 0


def test_very_long_repetition(make_docs):
    row = repetition.repetition_rules(make_docs(["ab cd " * 100_000])).first()
    assert (row.n_repeat_words, row.longest_repeat, row.kept) == (200_000, 199_998, False)


def test_memory_stays_small_on_long_repetitive_texts():
    rng = np.random.default_rng(2)
    words = np.tile(rng.integers(0, 1 << 62, 5000), 60)
    words[rng.integers(0, len(words), 40)] = 7
    tracemalloc.start()
    order, shared = repetition.repeats(words)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 * len(words)
    for k in rng.integers(1, len(words), 300):  # neighbours share what they are said to, and no more
        a, b, n = int(order[k - 1]), int(order[k]), int(shared[k])
        assert (words[a : a + n] == words[b : b + n]).all()
        assert max(a, b) + n == len(words) or words[a + n] != words[b + n]
