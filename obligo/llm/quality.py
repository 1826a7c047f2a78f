"""Quality of documents by co-training two views.

One classifier sees what a page says: the forms of its words and how they
follow each other.  The other sees what is known about the page: source,
language, length and layout.  Starting from labelled documents, each in turn
labels those it is surest of among all unlabelled ones, and the other learns
from them.
In the end both are calibrated on labelled documents held back, and their
log-odds are averaged into one score for every document.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obligo.llm.batches import packed, text_slices, unpacked
from obligo.llm.toxicity import labelled_sample, logistic, word_codes

LABELLED_DOCUMENTS = 8000
ROUNDS = 5
#: Documents that each classifier passes on per round, the surest of all.
PASSED_DOCUMENTS = 400
CONTENT_SIZE = 512
CATEGORY_SIZE = 64
LAYOUT_SIZE = 9
VIEWS = {"content": CONTENT_SIZE, "page": LAYOUT_SIZE + CATEGORY_SIZE}
#: Bytes that are compressed together.
PIECE = 4096

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")


def form_of(word: str) -> str:
    """A word with its letters folded to one sign per run and its last letters kept."""
    body = DIGITS.sub("9", LETTERS.sub("a", word))
    return f"{body}|{word[-2:]}"


def slot(text: str, size: int) -> int:
    return zlib.crc32(text.encode("utf-8", "surrogatepass")) % size


def content_view(texts: pa.Array) -> np.ndarray:
    """Shares of hashed word forms, and of words that repeat the one before."""
    words, codes, rows = word_codes(texts)
    slots = np.array([slot(form_of(w), CONTENT_SIZE - 1) for w in words], np.int64)
    n = len(texts)
    view = np.bincount(rows * CONTENT_SIZE + slots[codes] if len(codes) else rows,
                       minlength=n * CONTENT_SIZE).reshape(n, CONTENT_SIZE).astype(np.float32)
    repeats = np.flatnonzero((codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1]))
    view[:, -1] = np.bincount(rows[repeats], minlength=n)
    total = np.maximum(np.bincount(rows, minlength=n), 1)[:, None]
    return np.sqrt(view / total).astype(np.float32)


def compressibility(data: bytes) -> float:
    """Compressed share of a text, in pieces of equal reach so that long texts compare with short ones."""
    pieces = (data[i:i + PIECE] for i in range(0, max(len(data), 1), PIECE))
    return sum(len(zlib.compress(piece, 1)) for piece in pieces) / max(1, len(data))


def page_view(batch: pa.RecordBatch) -> np.ndarray:
    """Hashed source and language, and the layout of the page, per row."""
    view = np.zeros((batch.num_rows, LAYOUT_SIZE + CATEGORY_SIZE), np.float32)
    for i, (text, source, lang) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("text", "source", "lang")),
                                                 strict=True)):
        text = text or ""
        n, words = max(len(text), 1), text.count(" ") + 1
        lines = text.count("\n") + 1
        data = text.encode("utf-8", "surrogatepass")
        marks = len(data) - len(data.translate(None, b"!#$%&*|<>{}[]~^=@\\"))
        upper = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        stops = text.count(".") + text.count(",")
        view[i, :LAYOUT_SIZE] = (1, np.log1p(n) / 10, np.log1p(lines) / 5, np.log1p(words / lines) / 5, words / n,
                                 marks / n * 5, upper / n * 2, stops / words, compressibility(data))
        view[i, LAYOUT_SIZE + slot(f"source {source}", CATEGORY_SIZE)] = 0.3
        view[i, LAYOUT_SIZE + slot(f"lang {lang}", CATEGORY_SIZE)] = 0.3
    return view


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float = 1e-4,
                 steps: int = 150) -> np.ndarray:
    """Weighted logistic regression by accelerated gradient steps."""
    weight = weight / weight.sum()
    speed = 4.0 / max(float((weight * (x * x).sum(axis=1)).sum()), 1e-9)
    w, before = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(steps):
        ahead = w + step / (step + 3) * (w - before)
        gradient = (weight * (logistic(x @ ahead) - y)) @ x + decay * ahead
        before, w = w, ahead - speed * gradient
    return w


@dataclass
class Quality:
    """Weights of both views and the line that calibrates each."""

    content: np.ndarray
    page: np.ndarray
    lines: np.ndarray      # view x (slope, intercept)

    def log_odds(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of good quality, rows x views."""
        raw = np.stack([content @ self.content, page @ self.page], axis=1)
        return raw * self.lines[:, 0] + self.lines[:, 1]


def co_train(views: list[np.ndarray], labels: np.ndarray, pool: DataFrame, rounds: int = ROUNDS,
             passed: int = PASSED_DOCUMENTS) -> Quality:
    """Fit both classifiers; every fifth labelled row only serves to calibrate them."""
    held = np.arange(len(labels)) % 5 == 0
    if len(set(labels[held])) < 2 or len(set(labels[~held])) < 2:
        held = np.zeros(len(labels), bool)
    seed = labels[~held].astype(float)
    good = int(round(passed * seed.mean()))
    taught = [pa.table({"mark": pa.array([], pa.int64())}) for _ in views]     # rows that each view got from the other
    weights = []
    for turn in range(rounds + 1):
        weights = []
        for view, (name, size), got in zip(views, VIEWS.items(), taught, strict=True):
            x, y, weight = view[~held], seed, np.ones(len(seed))
            if len(got):
                x = np.concatenate([x, unpacked(got[name].combine_chunks(), size)])
                y = np.r_[seed, got["good"].to_numpy().astype(float)]
                weight = np.r_[weight, np.full(len(got), 0.5)]
            weights.append(fit_logistic(x, y, weight))
        if turn == rounds:
            break
        found = surest(pool, weights, [t["mark"].to_numpy() for t in taught], good, passed - good)
        for student in (0, 1):
            new = found.filter(pc.equal(found["student"], student))
            taught[student] = pa.concat_tables([taught[student], new]) if len(taught[student]) else new
    check = held if held.any() else ~held
    lines = [fit_logistic(np.stack([v[check] @ w, np.ones(check.sum())], axis=1), labels[check].astype(float),
                          np.ones(check.sum()), 1e-3, 400) for v, w in zip(views, weights, strict=True)]
    return Quality(*weights, np.array(lines))


def surest(pool: DataFrame, weights: list[np.ndarray], known: list[np.ndarray], good: int, bad: int) -> pa.Table:
    """The documents that each view is surest of, for the other to learn from.

    Returns at most ``good`` and ``bad`` rows for each ``student``, without those in
    ``known``, in an order that does not depend on the tasks.
    """
    def work(batches):
        for batch in batches:
            marks = batch.column("mark").to_numpy()
            views = [unpacked(batch.column(name), size) for name, size in VIEWS.items()]
            for teacher, student in ((0, 1), (1, 0)):
                score = views[teacher] @ weights[teacher]
                score[np.isin(marks, known[student])] = 0
                order = np.argsort(score)
                rows = np.union1d(order[:bad], order[len(order) - min(good, len(order)):])
                rows = rows[np.abs(score[rows]) > 1]
                if len(rows):
                    out = batch.take(pa.array(rows))
                    yield (out.append_column("student", pa.array(np.full(len(rows), student, np.int32)))
                           .append_column("good", pa.array(score[rows] > 0))
                           .append_column("sure", pa.array(np.abs(score[rows]).astype(float))))

    best = Window.partitionBy("student", "good").orderBy(F.desc("sure"), "mark")
    return (pool.mapInArrow(work, "mark long, content array<int>, page array<int>, student int, good boolean, sure double")
            .withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= max(good, bad))         # a constant limit is applied before the shuffle, too
            .where(F.col("rank") <= F.when(F.col("good"), good).otherwise(bad))
            .orderBy("student", "good", "rank").toArrow())


def describe(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id`` and both views of every document in packed form, with further columns as they are.

    Null texts count as empty, null sources and languages as one more value.
    Texts are read whole; other columns are not read.
    """
    def work(batches):
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), packed(content_view(batch.column("text"))), packed(page_view(batch))],
                [*kept, *VIEWS])

    kept = more or ("doc_id",)
    source = docs.select(*kept, "text", "source", "lang")
    own = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in kept)
    return source.mapInArrow(work, f"{own}, content array<int>, page array<int>")


def train(docs: DataFrame, described: DataFrame, labels: DataFrame, labelled: int = LABELLED_DOCUMENTS) -> Quality | None:
    """Co-train on a bounded sample of labelled documents and on all unlabelled ones.

    ``docs`` has ``doc_id, text, source, lang``, ``described`` is their description, and
    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Without both kinds of label
    there is no model.  Copies count once.
    """
    known = describe(labelled_sample(docs, labels, "quality", labelled, "doc_id", "text", "source", "lang")
                     .withColumn("label", F.col("label").cast("int")), "label").toArrow()
    truth = known["label"].to_numpy()
    if len(set(truth)) < 2:
        return None
    rated = labels.where(F.col("quality").isNotNull()).select("doc_id").distinct()
    pool = (described.join(rated, "doc_id", "left_anti").groupBy(F.xxhash64(*VIEWS).alias("mark"))
            .agg(*[F.first(c).alias(c) for c in VIEWS]).checkpoint())
    views = [unpacked(known[name].combine_chunks(), size) for name, size in VIEWS.items()]
    # Spark returns sampled rows in any order; sorted, the folds are the same every time.
    order = np.argsort([zlib.crc32(row.tobytes()) for row in views[0]], kind="stable")
    return co_train([view[order] for view in views], truth[order], pool)


def score_quality(described: DataFrame, model: Quality | None) -> DataFrame:
    """``doc_id``, ``quality`` (chance of good quality), both views' chances and ``keep`` per described document.

    Without a model every chance is one half and every document is kept.
    """
    def work(batches):
        for batch in batches:
            odds = np.zeros((batch.num_rows, 2))
            if model:
                odds = model.log_odds(*(unpacked(batch.column(name), size) for name, size in VIEWS.items()))
            both = logistic(odds.mean(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(both), *map(pa.array, logistic(odds).T), pa.array(both >= 0.5)],
                ["doc_id", "quality", "by_content", "by_page", "keep"])

    kind = described.schema["doc_id"].dataType.simpleString()
    return described.select("doc_id", *VIEWS).mapInArrow(
        work, f"doc_id {kind}, quality double, by_content double, by_page double, keep boolean")
