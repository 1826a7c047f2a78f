"""Severity of toxic language by cumulative-link ordinal regression.

A document's severity has ordered grades.  One weight per term is shared by
all thresholds between grades: P(grade > k) is the logistic function of the
text's score minus threshold k.  The expected severity is the sum of these
probabilities.

Terms are words and word stems (first letters), so inflected forms of a word
seen in training count too.  Labels only tell toxic from clean; the grade of a
toxic training document follows from how many of its terms are typical of
toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import hashed_sample, text_slices

#: Labelled documents that the model is fitted on.
TRAINING_DOCUMENTS = 20_000
#: Terms that tell toxic from clean documents best; the others are not used.
TERMS = 4096
LEAST_DOCUMENTS = 5
#: Least chi-squared of a term against the label; chance alone passes this once in 10,000 terms.
LEAST_SURPRISE = 15.0
GRADES = 4
STEM = 5
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def terms_of(word: str) -> list[str]:
    """The word without marks around it, and its stem if it is longer than that."""
    word = word.strip(MARKS)
    if not word or not word[0].isalpha():
        return []
    return [word, word[:STEM] + "*"] if len(word) > STEM else [word, word + "*"] if len(word) == STEM else [word]


def word_codes(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, the word number at each place, and the row of each place."""
    split = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = split.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), rows


@dataclass
class Severity:
    """A fitted model: a weight for each term, and the thresholds between grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Sum over a text's terms of weight times log(1 + count)."""
        words, codes, rows = word_codes(texts)
        numbers = {term: i for i, term in enumerate(self.weights)}
        weights = np.fromiter(self.weights.values(), float, len(numbers))
        return term_counts(words, codes, rows, numbers, len(texts)).dot(weights)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) for each text and each k from 0."""
        return logistic(self.scores(texts)[:, None] - self.thresholds)


@dataclass
class Counts:
    """log(1 + count) of terms by row, as a sparse matrix."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    size: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.terms], self.size)

    def back(self, errors: np.ndarray, terms: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * errors[self.rows], terms)


def term_counts(words, codes, rows, numbers: dict[str, int], size: int) -> Counts:
    """Counts of the numbered terms in each row."""
    pairs = [(i, numbers[t]) for i, word in enumerate(words) for t in terms_of(word) if t in numbers]
    if not pairs:
        return Counts(*[np.empty(0, int)] * 2, np.empty(0), size)
    word, term = np.array(pairs).T
    # At most two terms a word: one table for each.
    first, second = np.full(len(words), -1), np.full(len(words), -1)
    head = np.r_[True, word[1:] != word[:-1]]
    first[word[head]], second[word[~head]] = term[head], term[~head]
    keys = np.concatenate([rows[at] * len(numbers) + table[codes[at]] for table in (first, second)
                           for at in [np.flatnonzero(table[codes] >= 0)]])
    keys, counts = np.unique(keys, return_counts=True)
    return Counts(keys // len(numbers), keys % len(numbers), np.log1p(counts), size)


def logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_ordinal(counts: Counts, grades: np.ndarray, terms: int, steps: int = 600,
                decay: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the cumulative-link likelihood (Adam)."""
    top = GRADES - 1
    share = np.array([np.clip((grades > k).mean(), 1e-3, 1 - 1e-3) for k in range(top)])
    first = np.log(1 / share[0] - 1)
    gaps = np.log(np.maximum(np.diff(np.log(1 / share - 1)), 0.1))
    x = np.concatenate([np.zeros(terms), [first], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    n = max(1, len(grades))
    for step in range(1, steps + 1):
        weights, thresholds = x[:terms], x[terms] + np.r_[0, np.cumsum(np.exp(x[terms + 1:]))]
        edges = np.r_[np.inf, -thresholds, -np.inf]          # P(grade >= k) = logistic(score + edges[k])
        score = counts.dot(weights)
        low, high = logistic(score + edges[grades]), logistic(score + edges[grades + 1])
        chance = np.maximum(low - high, 1e-12)
        slope_low, slope_high = low * (1 - low) / chance, high * (1 - high) / chance
        by_threshold = np.array([slope_high[grades == k].sum() - slope_low[grades == k + 1].sum()
                                 for k in range(top)])
        tail = by_threshold[::-1].cumsum()[::-1]
        gradient = np.concatenate([counts.back(slope_low - slope_high, terms) / n - decay * weights,
                                   [tail[0] / n], tail[1:] * np.exp(x[terms + 1:]) / n])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        x = x + 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return x[:terms], x[terms] + np.r_[0, np.cumsum(np.exp(x[terms + 1:]))]


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_column: str,
                    text_column: str, *more: str) -> DataFrame:
    """``label`` and ``text`` of about ``rows`` labelled documents; copies count once.

    An id or a text with several labels takes the greatest.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy(F.col("doc_id").alias("__id")).agg(F.max(label).alias("label")))
    chosen = F.broadcast(hashed_sample(known, rows, "__id"))      # at most about ``rows`` ids
    own = docs.select(F.col(id_column).alias("__id"), F.coalesce(text_column, F.lit("")).alias("text"), *more)
    found = own.join(chosen, "__id").select("label", "text", *more)
    return found.groupBy(F.sha2("text", 256)).agg(F.max(F.struct(*found.columns)).alias("row")).select("row.*")


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          documents: int = TRAINING_DOCUMENTS) -> Severity:
    """Fit the model on a sample of ``documents`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1).  Without both kinds of
    label nothing can be learnt, and every text is clean.
    """
    sample = labelled_sample(docs, labels, "toxic", documents, id_column, text_column).select("label", "text")
    sample = sample.withColumn("toxic", (F.col("label") > 0).cast("int")).select("toxic", "text").checkpoint()
    totals = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return Severity({}, np.array([1.0, 2.0, 3.0]) * 20)

    def used_terms(batches):
        for batch in text_slices(batches, "text"):
            words, codes, rows = word_codes(batch.column("text"))
            terms = [terms_of(w) for w in words]
            ends = np.searchsorted(rows, np.arange(batch.num_rows), "right")
            found = [sorted({t for i in set(part.tolist()) for t in terms[i]})
                     for part in np.split(codes, ends[:-1])]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))],
                                             ["toxic", "terms"])

    used = sample.mapInArrow(used_terms, "toxic int, terms array<string>")
    a, n, t = F.col("hits"), F.col("documents"), totals[1] / (totals[0] + totals[1])
    surprise = (a - n * t) * (a - n * t) / (n * t * (1 - t))          # chi-squared of a term against the label
    chosen = (used.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("hits"), F.count(F.lit(1)).alias("documents"))
              .where((F.col("documents") >= LEAST_DOCUMENTS) & (surprise >= LEAST_SURPRISE))
              .orderBy(surprise.desc(), "term").limit(TERMS).collect())
    numbers = {r.term: i for i, r in enumerate(chosen)}
    typical = np.array([r.hits > 0.5 * r.documents for r in chosen], float)

    def sparse_rows(batches):
        for batch in text_slices(batches, "text"):
            counts = term_counts(*word_codes(batch.column("text")), numbers, batch.num_rows)
            at = np.searchsorted(counts.rows, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic"), pa.array([p.astype("<i4").tobytes() for p in np.split(counts.terms, at)]),
                 pa.array([p.astype("<f4").tobytes() for p in np.split(counts.values, at)])],
                ["toxic", "terms", "counts"])

    rows = sample.mapInArrow(sparse_rows, "toxic int, terms binary, counts binary").toArrow()
    terms = [np.frombuffer(x, "<i4") for x in rows["terms"].to_pylist()]
    values = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<f4").astype(float)
    counts = Counts(np.repeat(np.arange(len(terms)), [len(x) for x in terms]),
                    np.concatenate(terms).astype(np.int64), values, len(terms))
    toxic = rows["toxic"].to_numpy() > 0
    strength = counts.dot(typical)
    cuts = np.quantile(strength[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic, 1 + np.searchsorted(cuts, strength, "left"), 0)
    weights, thresholds = fit_ordinal(counts, grades, len(numbers))
    return Severity(dict(zip(numbers, weights.tolist(), strict=True)), thresholds)


def score_severity(docs: DataFrame, model: Severity, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 3), ``chance`` of any toxicity and ``toxic`` per input row.

    A text is toxic if the chance is at least one half.  Null texts count as empty.
    """
    def work(batches):
        for batch in text_slices(batches, "text"):
            chances = model.chances(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(axis=1)), pa.array(chances[:, 0]),
                 pa.array(chances[:, 0] >= 0.5)], ["doc_id", "severity", "chance", "toxic"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, severity double, chance double, toxic boolean")


def drop_toxic(docs: DataFrame, model: Severity, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns."""
    names = docs.columns
    at = names.index(text_column)
    wide = docs.toDF(*[f"c{i}" for i in range(len(names))])

    def work(batches):
        for batch in text_slices(batches, f"c{at}"):
            yield batch.filter(pa.array(model.chances(batch.column(at))[:, 0] < 0.5))

    return wide.mapInArrow(work, wide.schema).toDF(*names)
