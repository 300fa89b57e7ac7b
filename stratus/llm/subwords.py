"""Subword ids of texts by a tokenizer of the tokenizers library, one encoding per distinct word."""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cache

from tokenizers import Tokenizer

# Latin letters that lower-case to one letter, then symbols; no apostrophes
# (contractions) and no "<" (special tokens).
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:;=-@\[-`{-~]*)")


def default_path(name: str) -> str:
    """The tokenizer file ``name`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write a byte without a printable Latin-1 character as one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - printable))}


class _Parts(dict):
    """From letters or symbols without a blank to their ids, by the model alone."""

    def __init__(self, tokenizer: Tokenizer, limit: int):
        super().__init__({"": b""})
        self.tokenize, self.limit = tokenizer.model.tokenize, limit

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
            self[""] = b""
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(_byte_letters())
        self[part] = ids = _packed([t.id for t in self.tokenize(letters)])
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """From a blank-free word (UTF-8) to its ids, as little-endian unsigned 32-bit numbers.

    A word is encoded when it is first asked for. Beyond ``limit`` words the memory
    starts afresh, which costs time but changes no result. For tokenizers that
    lower-case and part letters from symbols, plain Latin words go straight to the
    model by parts, which more words share; all others take the library's full way.
    """

    def __init__(self, path: str, limit: int = 300_000):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            text = f.read()
        self.tokenizer, self.limit = Tokenizer.from_str(text), limit
        self.parts = _Parts(self.tokenizer, limit)
        self.small = self.tokenizer.get_vocab_size() <= 1 << 16  # ids fit 16 bits
        steps = json.dumps([json.loads(text)[k] for k in ("normalizer", "pre_tokenizer")])
        self._refuse_tokens_with_blanks(path)
        self.by_parts = all(x in steps for x in ('"Lowercase"', '"ByteLevel"', json.dumps(r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")[1:-1]))

    def _refuse_tokens_with_blanks(self, path: str) -> None:
        """Words can only be encoded one by one if the blanks between them leave no trace in the ids."""
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        probe = "one two  three\n\tfour 5 6, seven"
        if ids(probe) != [i for word in probe.split() for i in ids(word)]:
            raise ValueError(f"{path}: this tokenizer has tokens that hold the blank before a word; choose one that drops blanks")

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        text = word.decode()
        found = _PLAIN.fullmatch(text) if self.by_parts else None
        self[word] = ids = self.parts[found[1].lower()] + self.parts[found[2]] if found else _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return ids

    def of_text(self, text: bytes | None) -> bytes:
        """The ids of a whole text: no tokenizer of this kind joins words across blanks."""
        return b"".join(map(self.__getitem__, (text or b"").split()))


@cache
def word_ids(path: str) -> WordIds:
    """One per Python worker."""
    return WordIds(path)
