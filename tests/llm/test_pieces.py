"""Rebuilt SentencePiece models against the library itself, over made-up texts."""

import random
import struct

import sentencepiece

from stratus.llm import pieces, subwords

ODD = [None, "", " ", "  ", "\n", "a\n\nb", " lead", "trail ", "Hello  world\n new\tx ", "▁a ▁", "<s> </s> <unk> <0x0A>", "日本語 é é 👩‍👧", "aaaa aaaaaaaaa", "     five", "x\r\ny", "1234567890", "w" * 5000]


def _texts():
    rng = random.Random(8)
    return ODD + ["".join(rng.choices("abcdefghiénorst  \n.,A1", k=rng.randrange(300))) for _ in range(300)]


def test_ids_match_the_library(make_docs):
    path, texts = subwords.default_path("piece_bpe_32k.model"), _texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encoded(make_docs(texts), path).cache()
    rows = {r.doc_id: r for r in found.collect()}
    assert {k: r.ids for k, r in rows.items()} == {k: library.encode(t or "") for k, t in enumerate(texts)}
    assert all(r.same_as_library and r.round_trip and r.n_ids == len(r.ids) for r in rows.values())
    back = {r.doc_id: r.text for r in pieces.decoded(found, path).collect()}
    assert back == {k: (t or "").replace("▁", " ") for k, t in enumerate(texts)}
    assert pieces.encoded(make_docs(["a"]).limit(0), path).count() == 0


def _message(*parts):
    """A protobuf message of (field, number | bytes | float)."""
    out = b""
    for field, value in parts:
        if isinstance(value, float):
            out += bytes([field << 3 | 5]) + struct.pack("<f", value)
        elif isinstance(value, int):
            out += bytes([field << 3, value])
        else:
            size = len(value)
            out += bytes([field << 3 | 2]) + (bytes([size]) if size < 128 else bytes([size & 127 | 128, size >> 7])) + value
    return out


def test_unigram_model(tmp_path):
    """A small made-up unigram model with byte fallback."""
    own = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3), *[(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]]
    own += [("▁", -3.0, 1), ("a", -3.5, 1), ("b", -3.6, 1), ("ab", -4.0, 1), ("▁ab", -5.1, 1), ("ba", -4.4, 1), ("▁b", -4.9, 1), ("aab", -6.2, 1)]
    message = b"".join(_message((1, _message((1, t.encode()), (2, s), (3, k)))) for t, s, k in own)
    message += _message((2, _message((3, 1)) + b"\x98\x02\x01"), (3, _message((1, b"identity"), (3, 1), (4, 0), (5, 1))))
    path = tmp_path / "small.model"
    path.write_bytes(message)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=str(path)), pieces.Codec(str(path))
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabb cé\n", k=rng.randrange(30))) for _ in range(300)]
    ids, same = codec.encode(texts)
    assert [i.tolist() for i in ids] == library.encode(texts)
    assert all(same)
