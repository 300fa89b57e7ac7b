"""SentencePiece encoding and decoding with the tokenizers library.

The model file is a protobuf message. Its pieces, scores and normaliser settings
are read from it and rebuilt as a tokenizer of the tokenizers library: a BPE or
unigram model with byte fallback behind a normaliser that writes blanks as the
marker. Texts are cut where no piece reaches across, each distinct cut is encoded
once in a multithreaded batch, and each is checked against SentencePiece itself.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, models, normalizers

from stratus.llm.text import id_and_text, map_texts

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message; fixed-width values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class Model:
    """What a SentencePiece model file says: pieces as (text, score, kind), its type and its normaliser."""

    def __init__(self, message: bytes):
        self.pieces, self.type, self.charsmap = [], UNIGRAM, b""
        self.dummy_prefix = self.squeeze = True
        for field, value in fields(message):
            if field == 1:
                own = dict(fields(value))
                self.pieces.append((own[1].decode(), struct.unpack("<f", own.get(2, bytes(4)))[0], own.get(3, NORMAL)))
            elif field == 2:
                self.type = dict(fields(value)).get(3, UNIGRAM)
            elif field == 3:
                own = dict(fields(value))
                self.charsmap, self.dummy_prefix, self.squeeze = own.get(2, b""), bool(own.get(3, 1)), bool(own.get(4, 1))
        if self.type not in (UNIGRAM, BPE) or any(kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for *_, kind in self.pieces):
            raise ValueError("only unigram and BPE models without user-defined or unused pieces are supported")

    def tokenizer(self) -> Tokenizer:
        """Encodes text that is already cut and marked."""
        unknown = next(k for k, (*_, kind) in enumerate(self.pieces) if kind == UNKNOWN)
        bytes_known = any(kind == BYTE for *_, kind in self.pieces)
        if self.type == UNIGRAM:
            worst = min(score for _, score, _ in self.pieces) - 1000
            vocabulary = [(text, score if kind == NORMAL else worst) for text, score, kind in self.pieces]
            return Tokenizer(models.Unigram(vocabulary, unknown, bytes_known))
        ids = {text: k for k, (text, _, kind) in enumerate(self.pieces) if kind == NORMAL}
        merges = []
        for text, k in ids.items():
            merges += [(-self.pieces[k][1], k, text[:at], text[at:]) for at in range(1, len(text)) if text[:at] in ids and text[at:] in ids]
        every = {text: k for k, (text, *_) in enumerate(self.pieces)}
        return Tokenizer(models.BPE(every, [m[2:] for m in sorted(merges)], unk_token=self.pieces[unknown][0], fuse_unk=True, byte_fallback=bytes_known))


class Codec:
    """Encodes and decodes with a model file; remembers up to ``limit`` cuts."""

    def __init__(self, path: str, limit: int = 400_000):
        with open(path, "rb") as f:
            message = f.read()
        self.model, self.limit, self.known = Model(message), limit, {}
        self.tokenizer = self.model.tokenizer()
        steps = [normalizers.Precompiled(self.model.charsmap)] if self.model.charsmap else []
        if self.model.squeeze:
            steps += [normalizers.Replace(Regex(f"[ {MARK}]+"), " "), normalizers.Strip()]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.checker = sentencepiece.SentencePieceProcessor(model_proto=message)
        texts = [text for text, _, kind in self.model.pieces if kind == NORMAL]
        inside = "".join(x for x in texts if len(x) > 1)
        # Marks begin a cut unless a piece has one behind other characters; line ends stand alone unless a piece has them.
        marks = not any(re.search(f"[^{MARK}]{MARK}", x) for x in texts)
        alone = "" if "\n" in inside else "\n"
        self.cut = re.compile(f"{MARK}+[^{MARK}{alone}]*|[^{MARK}{alone}]+" + (f"|{alone}" if alone else "") if marks else r"(?s).+").findall
        self.bytes = [bytes([int(text[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else text.replace(MARK, " ").encode() for text, _, kind in self.model.pieces]

    def marked(self, text: str) -> str:
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return (MARK + text if self.model.dummy_prefix and text else text).replace(" ", MARK)

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The ids of each text, and whether SentencePiece gives the same for all of its cuts."""
        cuts = [self.cut(self.marked(t)) for t in texts]
        new = list({c for own in cuts for c in own} - self.known.keys())
        if len(self.known) + len(new) > self.limit:
            self.known.clear()
            new = list({c for own in cuts for c in own})
        wanted = self._checked(new)
        for cut, found, want in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), wanted, strict=True):
            self.known[cut] = np.array(found.ids, "<u4").tobytes(), found.ids == want
        found = [[self.known[c] for c in own] for own in cuts]
        return [np.frombuffer(b"".join([ids for ids, _ in own]), "<u4") for own in found], [all(same for _, same in own) for own in found]

    def _checked(self, cuts: list[str]) -> list[list[int]]:
        """SentencePiece's ids of marked cuts; it puts a mark of its own before each text."""
        if not self.model.dummy_prefix:
            return self.checker.encode(cuts)
        # A line end parts what follows from that mark, and is taken off again.
        lead = self.checker.encode("\n")
        return [ids[len(lead) :] for ids in self.checker.encode(["\n" + c for c in cuts])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that encoding puts first."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


@cache
def codec(path: str) -> Codec:
    """One per Python worker."""
    return Codec(path)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, n_ids, same_as_library, round_trip`` for every row of ``docs`` (``doc_id``, ``text``).

    ``path``: a SentencePiece model file. ``round_trip``: whether decoding the ids gives
    the text back, up to what the model's normaliser changes. Null counts as empty,
    and an empty text has no ids. Repeated rows get equal results.
    """

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        own, texts = codec(path), [t or "" for t in part["text"].to_pylist()]
        ids, same = own.encode(texts)
        back = [own.decode(i) == own.marked(t)[own.model.dummy_prefix :].replace(MARK, " ") for i, t in zip(ids, texts, strict=True)]
        sizes = np.array([len(i) for i in ids], np.int32)
        values = pa.array(np.concatenate([np.empty(0, np.int32), *ids]).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), values), pa.array(sizes.astype(np.int64)), pa.array(same), pa.array(back)],
            names=["doc_id", "ids", "n_ids", "same_as_library", "round_trip"],
        )

    return map_texts(id_and_text(docs), encode, "doc_id long, ids array<int>, n_ids long, same_as_library boolean, round_trip boolean")


def decoded(encoded_docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, text`` from the ``ids`` of :func:`encoded`; null ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [codec(path).decode(np.array(ids or [], np.int64)) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded_docs.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
