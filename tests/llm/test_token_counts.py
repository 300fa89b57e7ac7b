"""Word-wise ids and counts against the library over whole texts."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratus.llm import packing, subwords, token_counts

ODD = [None, "", " ", "\n\t", "don't WON'T 'tis it's'", "a<|endoftext|>b <|startoftext|>", "<|endoftext|", "x\xa0y　z\x85q\x1cr", "é É ß ẞ İ ſ Σας ΟΔΟΣ", "12³ ½ 9a9",
       "naïve—œuvre €5 ¿qué? ª º µ × ÷ ÿ Ÿ", "日本語 テキスト 한국어", "👩‍👩‍👧 a‍b", "###%%%&&& *** $$$ a### b@c.d f(x)=[y]", "A" * 3000, "tab\tnew\nline\x0bvt\x0cff\rcr", "﻿bom ﬁ"]


def _texts():
    rng = random.Random(2)
    letters = "abcdeéÉßüÇ ,.!-'#1\n\t"
    return ODD + ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(200)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json"])
def test_counts_match_the_library(make_docs, name):
    path, texts = subwords.default_path(name), _texts()
    tokenizer = Tokenizer.from_file(path)
    expected = {}
    for k, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        expected[k] = (len((t or "").encode()), n, n > 20)
    rows = token_counts.token_counts(make_docs(texts), path, limit=20).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected
    assert token_counts.token_counts(make_docs(texts).limit(0), path).count() == 0


def test_small_memory_changes_nothing():
    path = subwords.default_path("word_bpe_49k.json")
    small, tokenizer = subwords.WordIds(path, limit=3), Tokenizer.from_file(path)
    for t in _texts():
        ids = np.frombuffer(small.of_text((t or "").encode()), "<u4").tolist()
        assert ids == tokenizer.encode(t or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(make_docs):
    path, texts = subwords.default_path("word_bpe_49k.json"), _texts() + ["word " * 500]
    tokenizer = Tokenizer.from_file(path)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for k, t in enumerate(texts)}
    rows = packing.packed(make_docs(texts), path, end_id=1, max_tokens=64).collect()
    pieces, filled = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        part = np.frombuffer(bytes(r.ids), "<u4").tolist()
        assert r.start == 64 * r.piece and r.length == len(part) <= 64
        pieces.setdefault(r.doc_id, []).extend(part)
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == ids
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(filled) <= 1.02 * sum(map(len, ids.values())) / 64 + 8  # 8 tasks may each end with an open sequence


def test_packing_keeps_every_constraint(make_docs):
    path = subwords.default_path("word_bpe_49k.json")
    docs = make_docs(["a " * n for n in (1, 2, 3, 5, 8, 9, 14)] * 20).coalesce(1)
    for by in ("residual", "dot"):
        rows = packing.packed(docs, path, end_id=1, max_tokens=32, max_docs=3, max_cost=300, by=by).collect()
        groups = {}
        for r in rows:
            groups.setdefault(r.sequence_id, []).append(r.length)
        assert all(sum(g) <= 32 and len(g) <= 3 and sum(n * n for n in g) <= 300 for g in groups.values())
        assert len(rows) == 140


def test_piece_digests():
    assert zlib.crc32(np.array([1], "<u4").tobytes()) == zlib.crc32(b"\x01\0\0\0")


def test_frequent_words_come_from_all_documents(make_docs, monkeypatch):
    monkeypatch.setattr(token_counts, "WORDS_PER_TASK", 3)
    docs = make_docs(["b a"] * 40 + ["c"] * 30 + ["d"] * 10 + [None, ""]).repartition(4)
    assert token_counts.frequent_words(docs, 3) == [b"a", b"b", b"c"]


def test_tokenizers_that_keep_blanks_are_refused():
    with pytest.raises(ValueError, match="blank"):
        subwords.WordIds(subwords.default_path("byte_bpe_50k.json"))
