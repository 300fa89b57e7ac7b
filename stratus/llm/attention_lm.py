"""Language-model scores of whole texts by a small causal self-attention model in numpy.

The model reads subword ids. Attention over the ids so far gives the weights of a
few next-id distributions; their mixture is the prediction, an exact probability
at little cost per id. The first distribution is the frequency of ids in all
training documents. The attention starts from windows of a few of them and is then
trained on every id of all of them, by all tasks side by side. The other distributions follow from expected counts over all
training documents. Texts are scored in overlapping windows: each id is
scored once, with at least ``CONTEXT`` ids before it in view.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.subwords import word_ids
from stratus.llm.text import id_and_text, map_texts, mixed, slices, word_hashes
from stratus.session import written

WINDOW, CONTEXT = 32, 8
WIDTH, MIXED = 16, 16
FREQUENT = 200_000
SAMPLE_DOCS, SAMPLE_WINDOWS = 2000, 32  # to start from
BATCH = 256  # windows to a step of the training on all documents

_ONES = np.ones((max(WINDOW, MIXED), 1), np.float32)
_FUTURE = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


@dataclass
class Scorer:
    """The trained model with its layers folded into one row per id."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray  # what an attended id adds to the mixture's log-weights
    last: np.ndarray  # what the latest id adds by itself
    distance: np.ndarray  # attention by distance, and the future masked
    emit: np.ndarray  # per id: its probability in each distribution

    def weights(self, ids: np.ndarray) -> np.ndarray:
        """Mixture weights after every id of windows of ids."""
        rows = lambda table: np.take(table, ids, axis=0)
        scores = rows(self.query) @ np.ascontiguousarray(rows(self.key).transpose(0, 2, 1))
        scores += self.distance[: ids.shape[1], : ids.shape[1]]
        np.exp(np.minimum(scores, 30, out=scores), out=scores)
        mix = scores @ rows(self.value)
        mix /= scores @ _ONES[: ids.shape[1]]  # sums, faster than by adding up
        mix += rows(self.last)
        np.exp(np.clip(mix, -30, 30, out=mix), out=mix)
        mix /= mix @ _ONES[:MIXED]
        return mix

    def _read(self, texts: list[np.ndarray], start: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Some windows of the texts at a time: whose they are, their ids, the mixture weights before each id, and which ids count here."""
        step = WINDOW - CONTEXT
        windows = np.array([max(0, -(-(len(t) - WINDOW) // step)) + 1 for t in texts])
        sizes = step * (windows - 1) + WINDOW
        ends = np.cumsum(sizes)
        wanted, valid = np.full(sizes.sum(), start, np.int64), np.zeros(sizes.sum(), bool)
        for ids, at in zip(texts, ends - sizes, strict=True):
            wanted[at : at + len(ids)] = ids
            valid[at : at + len(ids)] = True
        seen = np.append(start, wanted[:-1])
        seen[ends - sizes] = start
        order = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        first = np.repeat(ends - sizes, windows) + order * step
        owner = np.repeat(np.arange(len(texts)), windows)
        for at in range(0, len(first), 256):
            places = first[at : at + 256, None] + np.arange(WINDOW)
            new = valid[places]
            new[order[at : at + 256] > 0, :CONTEXT] = False  # read by the window before
            yield owner[at : at + 256], wanted[places], self.weights(seen[places]), new

    def scores(self, texts: list[np.ndarray], start: int) -> np.ndarray:
        """log10 probability of each text (one id at least); ``start`` stands before its first id."""
        total = np.zeros(len(texts))
        for owner, wanted, mix, new in self._read(texts, start):
            logs = np.log10(np.einsum("btz,btz->bt", mix, np.take(self.emit, wanted, axis=0)))
            logs[~new] = 0
            total += np.bincount(owner, logs.sum(axis=1, dtype=float), len(texts))
        return total

    def add_expected(self, texts: list[np.ndarray], start: int, total: np.ndarray) -> None:
        """Adds to ``total`` how often each id of the texts is expected to come from each distribution."""
        for _, wanted, mix, new in self._read(texts, start):
            ids = wanted[new]
            blame = mix[new] * np.take(self.emit, ids, axis=0)
            blame /= blame @ _ONES[:MIXED]
            np.add.at(total.reshape(-1), (ids[:, None] * MIXED + np.arange(MIXED)).ravel(), blame.ravel().astype(float))


def _distributions(gathered: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The next-id distributions by expected counts; the first is ``base``."""
    emit = gathered + 20 * base[:, None]
    emit = emit / emit.sum(axis=0)
    emit[:, 0] = base
    return emit.astype(np.float32)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    return ((counts + 0.5) / (counts.sum() + 0.5 * len(counts))).astype(np.float32)


_PLACES = np.arange(BATCH)[:, None] * WINDOW + np.arange(WINDOW + 1)
_AWAY = np.abs(np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None])


@dataclass
class Attention:
    """The parameters of the attention by name, and the mean square of each one's slopes."""

    layers: dict[str, np.ndarray]
    squares: dict[str, np.ndarray]

    @staticmethod
    def random(size: int, rng: np.random.Generator) -> Attention:
        normal = lambda *shape, scale=0.3: (rng.standard_normal(shape) * scale).astype(np.float32)
        p = {"e": normal(size, WIDTH), "q": normal(WIDTH, WIDTH), "k": normal(WIDTH, WIDTH), "v": normal(WIDTH, MIXED), "s": normal(WIDTH, MIXED, scale=1.0), "g": np.zeros(MIXED, np.float32), "r": np.zeros(WINDOW, np.float32)}
        return Attention(p, {n: np.zeros_like(x) for n, x in p.items()})

    def folded(self, emit: np.ndarray) -> Scorer:
        p, e = self.layers, self.layers["e"]
        return Scorer(e @ p["q"] / WIDTH**0.5, e @ p["k"], e @ p["v"], e @ p["s"] + p["g"], (p["r"][_AWAY] + _FUTURE).astype(np.float32), emit)

    def slopes(self, ids: np.ndarray, emit: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Slopes of the likelihood of windows of ids, for "e" one for each id that they begin with, and which distribution each next id comes from."""
        p, seen, wanted = self.layers, ids[:, :-1], ids[:, 1:]
        e = p["e"][seen]
        q, k, v = e @ p["q"] / WIDTH**0.5, e @ p["k"], e @ p["v"]
        a = np.exp(np.minimum(q @ k.transpose(0, 2, 1) + p["r"][_AWAY] + _FUTURE, 30))
        a /= a.sum(axis=2, keepdims=True)
        mix = np.exp(np.clip(a @ v + e @ p["s"] + p["g"], -30, 30))
        mix /= mix.sum(axis=2, keepdims=True)
        blame = mix * emit[wanted]
        blame /= blame.sum(axis=2, keepdims=True)
        d = (mix - blame) / (seen.size / 8)
        da = d @ v.transpose(0, 2, 1)
        ds = a * (da - (da * a).sum(axis=2, keepdims=True))
        dv, dq, dk = a.transpose(0, 2, 1) @ d, ds @ k / WIDTH**0.5, ds.transpose(0, 2, 1) @ q
        flat = lambda x: x.reshape(-1, x.shape[-1])
        return {
            "e": flat(dq @ p["q"].T + dk @ p["k"].T + dv @ p["v"].T + d @ p["s"].T),
            "q": flat(e).T @ flat(dq), "k": flat(e).T @ flat(dk), "v": flat(e).T @ flat(dv), "s": flat(e).T @ flat(d), "g": flat(d).sum(axis=0),
            "r": np.bincount(_AWAY.ravel(), ds.sum(axis=0).ravel(), WINDOW).astype(np.float32),
        }, blame

    def learn(self, ids: np.ndarray, emit: np.ndarray, rate: float = 0.002) -> None:
        """One step along the slopes, measured by what they were like in earlier training."""
        slopes, _ = self.slopes(ids, emit)
        seen, at = np.unique(ids[:, :-1], return_inverse=True)
        own = np.zeros((len(seen), WIDTH), np.float32)
        np.add.at(own, at.ravel(), slopes.pop("e"))
        self.layers["e"][seen] -= rate * np.clip(own / (np.sqrt(self.squares["e"][seen]) + 1e-4), -5, 5)
        for name, slope in slopes.items():
            self.layers[name] -= rate * np.clip(slope / (np.sqrt(self.squares[name]) + 1e-6), -5, 5)


def train(windows: np.ndarray, counts: np.ndarray, steps: int = 700, batch: int = 64, seed: int = 3) -> tuple[Attention, np.ndarray]:
    """Fits the model to ``windows`` (rows of WINDOW + 1 ids); ``counts``: how often each id occurs in training documents.

    The distributions, returned second, follow from expected counts; attention and
    mixture weights follow the gradient of the likelihood (Adam).
    """
    rng = np.random.default_rng(seed)
    base = _frequencies(counts)
    model = Attention.random(len(counts), rng)
    speeds = {n: np.zeros_like(x) for n, x in model.layers.items()}
    gathered = base[:, None] * len(counts) * rng.gamma(1.0, 1.0, (len(counts), MIXED)).astype(np.float32) * 0.05
    emit = _distributions(gathered, base)
    for step in range(1, steps + 1 if len(windows) else 1):
        ids = windows[rng.integers(0, len(windows), batch)]
        emit = _distributions(gathered, base) if step % 5 == 0 else emit
        slopes, blame = model.slopes(ids, emit)
        gathered *= 1 - 1 / min(step + 5, 200)
        np.add.at(gathered, ids[:, 1:].ravel(), blame.reshape(-1, MIXED))
        of_ids = np.zeros_like(model.layers["e"])
        np.add.at(of_ids, ids[:, :-1].ravel(), slopes["e"])
        for name, slope in (slopes | {"e": of_ids}).items():
            first, second = speeds[name], model.squares[name]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            model.layers[name] -= 0.02 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    return model, _distributions(gathered, base)


# ---- Word frequencies: the base score -------------------------------------------------------

_END = mixed(np.array([3], np.uint64)).view(np.int64)[0]


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``n``: how often each word, and the end of a text, occurs in ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            words, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n.astype(np.int64))], names=["word", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = word_hashes(part["text"])[0].view(np.int64)
                held.append(np.append(words, np.full(part.num_rows, _END)))
                size += len(held[-1])
                if size > 8_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _looked_up(docs: DataFrame, counts: DataFrame, path: str, end_id: int) -> DataFrame:
    """Every text as ids, with the score of its frequent words and the hashes of its ``others``.

    The table of frequent words has a fixed size, so every task can have it.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow().sort_by("word")
    table = docs.sparkSession.sparkContext.broadcast((top["word"].to_numpy(), top["n"].to_numpy()))
    end, numbered = np.array([end_id], "<u4").tobytes(), [0]

    def look_up(part: pa.RecordBatch) -> pa.RecordBatch:
        known, n = table.value
        found, starts = word_hashes(part["text"])
        ends = starts[1:] + np.arange(1, part.num_rows + 1)  # behind each text's end mark
        own, is_word = np.full(len(found) + part.num_rows, _END), np.ones(len(found) + part.num_rows, bool)
        is_word[ends - 1] = False
        own[is_word] = found.view(np.int64)
        at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
        hit = known[at] == own if len(known) else np.zeros(len(own), bool)
        logs = np.zeros(len(own))
        logs[hit] = np.log10(n[at[hit]] + 0.5)
        first = np.append(0, ends)
        missed = np.append(0, np.cumsum(~hit))[first].astype(np.int32)
        ids = [np.frombuffer(word_ids(path).of_text(t) + end, "<u4").astype("<u2" if word_ids(path).small else "<u4").tobytes() for t in part["text"].cast(pa.large_binary()).to_pylist()]
        rows = (TaskContext.get().partitionId() << 33) + numbered[0] + np.arange(part.num_rows)
        numbered[0] += part.num_rows
        return pa.RecordBatch.from_pydict({
            "row": pa.array(rows), "doc_id": part["doc_id"], "held_out": part["held_out"], "ids": pa.array(ids, pa.binary()), "n_tokens": pa.array(np.diff(first)),
            "n_frequent": pa.array(np.diff(first) - np.diff(missed)), "frequent_score": pa.array(np.add.reduceat(logs, first[:-1])),
            "others": pa.ListArray.from_arrays(pa.array(missed), pa.array(own[~hit])),
        })

    schema = "row long, doc_id long, held_out boolean, ids binary, n_tokens long, n_frequent long, frequent_score double, others array<long>"
    return written(map_texts(docs, look_up, schema), "looked-up")


# ---- The attention model over the corpus -----------------------------------------------------


def _ids(packed: bytes, path: str) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if word_ids(path).small else "<u4").astype(np.int64)


def _trained(texts: DataFrame, path: str, end_id: int, steps: int) -> Scorer:
    """The model of the training rows of ``texts``: distributions and attention from all of them; a few give the attention's first values."""
    size = word_ids(path).tokenizer.get_vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, "ids"):
                total += np.bincount(_ids(b"".join(part["ids"].to_pylist()), path), minlength=size)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for packed in part["ids"].to_pylist():
            ids = np.append(end_id, _ids(packed, path))
            starts = np.unique(np.linspace(0, max(0, len(ids) - WINDOW - 1), SAMPLE_WINDOWS).astype(int))
            found += [ids[at : at + WINDOW + 1].astype("<i8").tobytes() for at in starts if len(ids) > WINDOW]
        return pa.RecordBatch.from_pydict({"window": pa.array(found, pa.binary())})

    training = texts.where("NOT held_out")
    counts = np.zeros(size, np.int64)
    for row in training.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():  # a row for each id at most
        counts[row.id] = row.n
    some = training.select("row").orderBy(F.xxhash64("row"), "row").limit(SAMPLE_DOCS)
    windows = sorted(r.window for r in map_texts(training.join(F.broadcast(some), "row").select("ids"), cut, "window binary", "ids").collect())
    model, emit = train(np.frombuffer(b"".join(windows), "<i8").reshape(-1, WINDOW + 1), counts, steps)
    scorer = _learnt_together(training, model, emit, path, end_id).folded(emit)
    return replace(scorer, emit=_distributions(_expected(training, scorer, path, end_id), _frequencies(counts)))


def _learnt_together(training: DataFrame, model: Attention, emit: np.ndarray, path: str, end_id: int) -> Attention:
    """``model`` after every task has gone on training it on all of its documents.

    Their ids are read as one sequence, cut so that each id is learnt once as the next one.
    The parameters that the tasks arrive at are averaged, those of an id by how often
    each task has seen it.
    """
    shared, names = training.sparkSession.sparkContext.broadcast((model, emit)), [f"v{k}" for k in range(WIDTH)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, emit = shared.value
        own = Attention({n: x.copy() for n, x in start.layers.items()}, start.squares)
        seen, steps, held = np.zeros(len(emit), np.int64), 0, np.array([end_id])

        def take(windows: np.ndarray) -> None:
            nonlocal steps
            own.learn(windows, emit)
            np.add.at(seen, windows[:, :-1].ravel(), 1)
            steps += 1

        for batch in batches:
            for part in slices(batch, "ids"):
                held = np.append(held, _ids(b"".join(part["ids"].to_pylist()), path))
                while len(held) > BATCH * WINDOW:
                    take(held[_PLACES])
                    held = held[BATCH * WINDOW :]
        if len(held) > 1:  # filled up in front with ends of texts
            rest = np.append(np.full(-(len(held) - 1) % WINDOW, end_id), held)
            take(rest[_PLACES[: len(rest) // WINDOW]])
        if steps:
            for name, layer in own.layers.items():
                rows = layer.reshape(-1, WIDTH)
                n = seen if name == "e" else np.full(len(rows), steps)
                some = np.flatnonzero(n)
                columns = (n[some, None] * rows[some]).astype(float).T.copy()
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(some)), *map(pa.array, (some, n[some], *columns))], names=["name", "row", "n", *names])

    schema = ", ".join(["name string, row long, n long", *(f"{v} double" for v in names)])
    found = training.select("ids").mapInArrow(learn, schema).groupBy("name", "row").agg(F.sum("n"), *[F.sum(v) for v in names])
    for name, row, n, *values in found.collect():  # a row for each id at most
        model.layers[name].reshape(-1, WIDTH)[row] = np.array(values) / n
    return model


def _expected(training: DataFrame, model: Scorer, path: str, end_id: int) -> np.ndarray:
    """How often each id of ``training`` is expected to come from each distribution of ``model``."""
    shared, names = training.sparkSession.sparkContext.broadcast(model), [f"n{k}" for k in range(MIXED)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(shared.value.emit), MIXED))
        for batch in batches:
            for part in slices(batch, "ids"):
                shared.value.add_expected([_ids(ids, path) for ids in part["ids"].to_pylist()], end_id, total)
        seen = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[seen].T.copy())], names=["id", *names])

    found = training.select("ids").mapInArrow(expect, ", ".join(["id long", *(f"{n} double" for n in names)]))
    total = np.zeros((len(model.emit), MIXED))
    for row in found.groupBy("id").agg(*[F.sum(n).alias(n) for n in names]).collect():  # a row for each id at most
        total[row[0]] = row[1:]
    return total


def lm_scores(docs: DataFrame, path: str, end_id: int, steps: int = 700) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``) by the attention model and by word frequencies.

    Documents whose crc32 of the doc_id, written as text, is 1 modulo 5 are held out;
    all others train. ``path``: a tokenizer file; ``end_id``: the id that ends a text.
    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    n_ids``. Null texts count as empty: they are scored for their end alone. Rows
    without doc_id are held out; repeated rows are scored each. Without training
    documents all ids start out equally likely.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(True))
    docs = id_and_text(docs).withColumn("held_out", held_out)
    counts = written(_word_counts(docs.where("NOT held_out")), "word-counts")
    total = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    tokens = total.tokens or 0
    texts = _looked_up(docs, counts, path, end_id)
    model = docs.sparkSession.sparkContext.broadcast(_trained(texts, path, end_id, steps))

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        own = [_ids(ids, path) for ids in part["ids"].to_pylist()]
        return pa.RecordBatch.from_arrays(
            [*part.drop_columns(["ids"]).columns, pa.array([len(i) for i in own], pa.int64()), pa.array(model.value.scores(own, end_id))],
            names=[*part.drop_columns(["ids"]).column_names, "n_ids", "score"],
        )

    others = texts.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_others"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("others_score")
    )
    scored = map_texts(texts.drop("others"), score, "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, frequent_score double, n_ids long, score double", "ids")
    none = lambda c: F.coalesce(c, F.lit(0))
    share = float(np.log10(tokens + 0.5 * (total.words + 1)))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + none("n_others")).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + none("others_score") - F.col("n_tokens") * share).alias("base_score"), "score", "n_ids",
    )
