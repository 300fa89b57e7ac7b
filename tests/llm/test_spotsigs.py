"""Spot signatures and edited fingerprints against plain loops over made-up texts."""

import hashlib
import random

import pyarrow as pa
import pytest

from stratus.llm import spotsigs


def _texts():
    rng = random.Random(6)
    words = ["the", "of", "and", "le", *[f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(300)]]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 150))) for _ in range(120)]
    return [*texts, texts[0], None, "", "é", "!!! 12", "the", "The of", "x" * 300_000]


@pytest.mark.parametrize("count", [None, 1, 2])
def test_edited_texts(make_docs, count):
    texts = _texts()[:count]
    rows = spotsigs.edited_fingerprints(make_docs(texts, first=-3)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(-3, len(texts) - 3))
    prints = {}
    for r in rows:
        k = r.doc_id + 3
        text, after = texts[k] or "", texts[k - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        own, changed, following = spotsigs.spot_signatures(pa.array([text, edited, after]))
        assert r.n_chars == len(text)
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (spotsigs.fingerprint(own), spotsigs.fingerprint(changed))
        assert r.near_edited == pytest.approx(_jaccard(own, changed)) and r.near_next == pytest.approx(_jaccard(own, following))
        assert (r.n_signatures, r.length_partition) == (len(own), spotsigs.length_partition(len(own), 0.8))
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint


def _jaccard(a, b):
    a, b = set(a.tolist()), set(b.tolist())
    return len(a & b) / len(a | b) if a or b else 1.0


def test_signatures_are_anchors_with_chains():
    count = lambda t: len(spotsigs.spot_signatures(pa.array([t]))[0])
    assert [count(t) for t in ("", "?!", "cat", "cat dog", "the cat and the dog ran", "The CAT, and the dog ran")] == [0, 0, 1, 1, 4, 4]
    a, b = spotsigs.spot_signatures(pa.array(["the cat and the dog ran", "THE cat; and the dog ran."]))
    assert a.tolist() == b.tolist()


def test_texts_without_common_words_count_as_a_whole():
    words = [f"w{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(200)]
    changed = [*words[:150], "other", *words[151:]]
    for first in ([], ["the"]):
        a, b, c = spotsigs.spot_signatures(pa.array([" ".join(first + w) for w in (words, changed, words[:2] + words[100:])]))
        assert 0.9 < spotsigs.likeness(a, b) < 1.0
        assert spotsigs.likeness(a, c) < 0.6
    a, b = spotsigs.spot_signatures(pa.array(["red green blue", "red green white"]))
    assert a.tolist() != b.tolist()


def test_lengths_prune_only_what_cannot_be_alike():
    least = 0.6
    for n in range(1, 200):
        for m in range(n, 200):
            if n / m >= least:
                assert spotsigs.length_partition(m, least) - spotsigs.length_partition(n, least) <= 1
    a, b = spotsigs.spot_signatures(pa.array(["the cat sat", "the cat sat the dog ran the bird flew"]))
    assert spotsigs.likeness(a, b, 0.9) == 0.0 < spotsigs.likeness(a, b)


def test_no_documents(make_docs):
    assert spotsigs.edited_fingerprints(make_docs(["a"]).limit(0)).count() == 0
