"""Quality rules on how much of a text repeats, from its suffix array.

The suffixes of a text's words are sorted; the words that neighbours in that
order begin with alike are the repeated passages. A suffix lies deepest in the
interval of the longer of its two common beginnings, which is the longest
passage starting there that occurs elsewhere too. The union of these passages
is the repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stratus.llm.text import id_and_text, map_texts, shingle_hashes, texts_as_bytes, word_hashes

LEAST_REPEAT = 8
MEASURES = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long, base_failed boolean, kept boolean"

_BLANK = np.isin(np.arange(256), np.frombuffer(b" \t\n\v\f\r", np.uint8))
_CHARS = ~_BLANK & ((np.arange(256) & 0xC0) != 0x80)
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


class _Stretches:
    """Compares stretches of words of any length by two sums over them, modulo a prime each."""

    def __init__(self, words: np.ndarray):
        self.sums = []
        for prime, base in ((2_147_483_629, 1_000_003), (2_147_483_587, 998_244)):
            powers = np.ones(len(words) + 1, np.int64)
            known = 1
            while known < len(powers):  # each pass doubles how many powers are known
                more = min(known, len(powers) - known)
                powers[known : known + more] = powers[:more] * pow(base, known, prime) % prime
                known += more
            sums = np.append(0, np.cumsum((words % prime + 1) * powers[:-1] % prime)) % prime
            self.sums.append((sums, powers, prime))

    def same(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on are those from ``b`` on."""
        first, second, same = np.minimum(a, b), np.maximum(a, b), True
        for sums, powers, prime in self.sums:
            moved = (sums[first + length] - sums[first]) % prime * powers[second - first] % prime
            same &= moved == (sums[second + length] - sums[second]) % prime
        return same


def repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of a text's words, and how many words each suffix shares with the one before it."""
    n = len(words)
    numbers = ranks = _ranks(words)  # of the suffixes, by their first 1, 2, 4, ... words
    span = 1
    while ranks.max() < n - 1:
        after = np.zeros(n, np.int64)
        after[: max(0, n - span)] = ranks[span:] + 1
        ranks = _ranks(ranks * (n + 1) + after)
        span *= 2
    order, stretches = np.argsort(ranks), _Stretches(numbers)
    left, right, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    while span:
        inside = np.flatnonzero((np.maximum(left, right) + span) <= n)
        same = inside[stretches.same(left[inside], right[inside], span)]
        left[same] += span
        right[same] += span
        shared[same + 1] += span
        span //= 2
    return order, shared


def repeated_part(words: np.ndarray, least: int = LEAST_REPEAT) -> tuple[int, int]:
    """Words inside passages of ``least`` words or more that occur twice, and the longest such passage."""
    if len(words) <= least or len(np.unique(windows := shingle_hashes(words, least))) == len(windows):
        return 0, 0
    order, shared = repeats(words)
    longest = np.maximum(shared, np.append(shared[1:], 0))
    starts = longest >= least
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, order[starts], 1)
    np.add.at(edges, order[starts] + longest[starts], -1)
    return int((np.cumsum(edges) > 0).sum()), int(longest.max())


def _measured(part: pa.RecordBatch, max_covered: float, max_longest: int) -> pa.RecordBatch:
    words, first = word_hashes(part["text"], exact=True)
    data, starts = texts_as_bytes(part["text"])
    in_text = lambda table: np.diff(np.append(0, np.cumsum(table[data]))[starts])
    whole = data.tobytes()
    dup_lines, repeated = [], []
    for k in range(part.num_rows):
        lines = [x for x in whole[starts[k] : starts[k + 1]].split(b"\n") if x.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
        repeated.append(repeated_part(words[first[k] : first[k + 1]]))
    n_words = np.diff(first)
    covered, longest = np.array(repeated, np.int64).reshape(-1, 2).T
    failed = (n_words < 20) | (100 * covered > 30 * n_words)
    kept = ~failed & (covered <= max_covered * n_words) & (longest <= max_longest)
    columns = {
        "doc_id": part["doc_id"], "n_words": n_words, "word_chars": in_text(_CHARS), "n_symbols": in_text(_SYMBOLS), "n_dup_lines": np.array(dup_lines, np.int64),
        "n_repeat_words": covered, "longest_repeat": longest, "base_failed": failed, "kept": kept,
    }
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def repetition_rules(docs: DataFrame, max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """The measures of every row of ``docs`` (``doc_id``, ``text``) and whether the rules keep it.

    A text fails outright with fewer than 20 words or over 30 % of them in repeated
    passages of eight words or more; the suffix-array rules then allow ``max_covered``
    of the words in such passages and none over ``max_longest`` words. Words that
    differ in case are different. Null and
    empty texts have no words and are not kept. Equal rows get equal results.
    """
    return map_texts(id_and_text(docs), lambda part: _measured(part, max_covered, max_longest), MEASURES)


def passing(docs: DataFrame, max_covered: float = 0.3, max_longest: int = 100) -> DataFrame:
    """The rows of ``docs`` that :func:`repetition_rules` keeps, with all their columns."""
    return map_texts(docs, lambda part: part.filter(_measured(part, max_covered, max_longest)["kept"]), docs.schema)
