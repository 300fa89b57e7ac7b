"""Language-model scores against plain loops, and held-out likelihood, on made-up texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from stratus.llm import attention_lm, subwords

END = 49407


def _texts():
    rng = random.Random(9)
    pairs = [("red", "apple"), ("green", "pear"), ("blue", "plum"), ("old", "tree"), ("new", "leaf")]
    texts = [" ".join(w for _ in range(rng.randrange(1, 80)) for w in rng.choice(pairs)) for _ in range(400)]
    return [*texts, None, "", " \n", "Unseen wörds here", "x " * 20_000]


@pytest.fixture(scope="module")
def rows(make_docs):
    return attention_lm.lm_scores(make_docs(_texts()), subwords.default_path("word_bpe_49k.json"), END, steps=300).collect()


def test_base_scores_match_plain_loops(rows, monkeypatch):
    texts = _texts()
    words = [[x.lower() for x in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + ["</end>"] for t in texts]
    held = [zlib.crc32(str(k).encode()) % 5 == 1 for k in range(len(texts))]
    counts = Counter(w for own, out in zip(words, held, strict=True) if not out for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = words[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in own))


def test_context_helps_on_held_out_texts(rows):
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert sum(r.score for r in held) > 0.75 * sum(r.base_score for r in held)


def test_scores_are_probabilities_and_do_not_depend_on_windows():
    rng = np.random.default_rng(2)
    attention, emit = attention_lm.train(rng.integers(0, 40, (200, attention_lm.WINDOW + 1)), np.arange(40), steps=20)
    model = attention.folded(emit)
    assert np.allclose(model.emit.sum(axis=0), 1, atol=1e-4)
    long = rng.integers(0, 40, 500)
    for n in (1, 8, 31, 32, 33, 56, 57, 200):
        alone = model.scores([long[:n]], 0)[0]
        assert alone == pytest.approx(model.scores([long[:3], long[:n], long[:90]], 0)[1], rel=1e-5)
        # By the definition: each id once, from a window with enough ids before it.
        own, seen = 0.0, np.append(0, long[: n - 1])
        for t in range(n):
            w = 0 if t < attention_lm.WINDOW else (t - attention_lm.CONTEXT) // (attention_lm.WINDOW - attention_lm.CONTEXT)
            start = w * (attention_lm.WINDOW - attention_lm.CONTEXT)
            mix = model.weights(seen[None, start : t + 1])[0, -1]
            own += math.log10(float(mix @ model.emit[long[t]]))
        assert alone == pytest.approx(own, rel=1e-4)


def test_the_model_learns_from_every_training_text(spark):
    rng, path = np.random.default_rng(5), subwords.default_path("word_bpe_49k.json")
    texts = [np.repeat(rng.integers(0, 400, n), 2) for n in rng.integers(1, 150, 300)]
    counts = np.bincount(np.concatenate(texts), minlength=49408)
    attention, emit = attention_lm.train(np.stack([t[:33] for t in texts[:40] if len(t) > 32]), counts, steps=50)
    model = attention.folded(emit)
    table = spark.createDataFrame([(bytearray(t.astype("<u2").tobytes()),) for t in texts], "ids binary")
    expected = attention_lm._expected(table, model, path, END)
    assert np.allclose(expected.sum(axis=1), counts, atol=1e-2)
    layers = {name: layer.copy() for name, layer in attention.layers.items()}
    learnt = attention_lm._learnt_together(table.repartition(2), attention, emit, path, END)
    assert all((learnt.layers[name] != layer).any() for name, layer in layers.items())
    assert learnt.folded(emit).scores(texts, END).sum() > model.scores(texts, END).sum()
    better = attention_lm.replace(model, emit=attention_lm._distributions(expected, attention_lm._frequencies(counts)))
    assert better.scores(texts, END).sum() > model.scores(texts, END).sum()


def test_attention_changes_for_every_id_of_short_and_long_texts(spark):
    path = subwords.default_path("word_bpe_49k.json")
    texts = [np.append(np.arange(at, at + n), END) for at, n in ((100, 3), (200, 32), (300, 33), (1000, 9000))]
    attention, emit = attention_lm.train(np.zeros((0, attention_lm.WINDOW + 1), np.int64), np.ones(49408), steps=1)
    before = attention.layers["e"].copy()
    table = spark.createDataFrame([(bytearray(t.astype("<u2").tobytes()),) for t in texts], "ids binary")
    learnt = attention_lm._learnt_together(table.coalesce(1), attention, emit, path, END).layers["e"]
    changed = set(np.flatnonzero((learnt != before).any(axis=1)))
    assert changed == set(np.concatenate(texts))


def test_rare_words_are_joined_and_empty_tables_pass(make_docs, monkeypatch, rows):
    monkeypatch.setattr(attention_lm, "FREQUENT", 3)
    path = subwords.default_path("word_bpe_49k.json")
    again = {r.doc_id: r for r in attention_lm.lm_scores(make_docs(_texts()), path, END, steps=1).collect()}
    assert all((again[r.doc_id].n_known, pytest.approx(again[r.doc_id].base_score)) == (r.n_known, r.base_score) for r in rows)
    assert attention_lm.lm_scores(make_docs(["a"]).limit(0), path, END, steps=1).count() == 0
