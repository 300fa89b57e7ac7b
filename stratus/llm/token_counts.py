"""Token counts by a two-tier lookup on the map side.

The lengths of the words that are most frequent in all documents are sent to every
task as one compact table. Other words are encoded where they occur and remembered
by the worker. What is shuffled to find the frequent words are each task's few
commonest ones with their counts. The table only saves time: every count is the
tokenizer's own.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.subwords import word_ids
from stratus.llm.text import id_and_text, map_texts, slices

WORDS_PER_TASK, DISTINCT_WORDS = 20_000, 400_000


class _Lengths(dict):
    """Worker memory of the second tier."""

    def __init__(self, frequent: dict[bytes, int], path: str):
        super().__init__(frequent)
        self.frequent, self.path = frequent, path

    def __missing__(self, word: bytes) -> int:
        if len(self) >= len(self.frequent) + 300_000:
            self.clear()
            self.update(self.frequent)
        self[word] = n = len(word_ids(self.path)[word]) // 4
        return n


def _commonest(counts: Counter, n: int) -> Counter:
    return Counter(dict(counts.most_common(n)))


def frequent_words(docs: DataFrame, n: int) -> list[bytes]:
    """The ``n`` words that occur most often in ``docs``, by each task's ``WORDS_PER_TASK`` commonest ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                counts.update(b" ".join(t or b"" for t in part["text"].cast(pa.large_binary()).to_pylist()).split())
                if len(counts) > DISTINCT_WORDS:  # rare words make room for new ones
                    counts = _commonest(counts, DISTINCT_WORDS // 2)
        words, numbers = zip(*counts.most_common(WORDS_PER_TASK), strict=True) if counts else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(numbers, pa.int64())], names=["word", "n"])

    totals = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(row.word) for row in totals.orderBy(F.desc("n"), "word").limit(n).collect()]


def token_counts(docs: DataFrame, path: str, limit: int = 2048, frequent: int = 50_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    ``path``: a tokenizer file of the tokenizers library. Null counts as empty, and
    an empty text has no tokens. Equal rows get equal results.
    """
    docs = id_and_text(docs)
    lengths = {word: len(word_ids(path)[word]) // 4 for word in frequent_words(docs, frequent)}
    table = docs.sparkSession.sparkContext.broadcast(lengths)
    memory: list[_Lengths] = []

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        if not memory:
            memory.append(_Lengths(table.value, path))
        texts = [t or b"" for t in part["text"].cast(pa.large_binary()).to_pylist()]
        counts = [sum(map(memory[0].__getitem__, t.split())) for t in texts]
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(map(len, texts), pa.int64()), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
        )

    return map_texts(docs, count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
