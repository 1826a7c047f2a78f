"""Sampling documents so that sources, languages and topics reach target weights.

The tokens of every combination of source, language and topic are counted over
all documents.  Iterative proportional fitting then finds one factor for each
source, each language and each topic; multiplied, they turn the counted tokens
into a mixture with the wanted share of every source, language and topic.  A
document is drawn with the product of its three factors as probability, scaled
so that the scarcest combination is kept whole.

Topics are clusters of hashed token ids.  Their weights, language averages and
cluster centres come from all documents: each text is read once and kept as a
short list of these, over which the sums of every pass are taken.  Each
language's average is taken off first, so that topics do not merely repeat the
language.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import packed, text_slices, unpacked
from obligo.llm.tokens import tokenizer, vocabulary_path

TOPICS = 8
TOPIC_STEPS = 16
#: Clusters with a smaller share of the documents are dissolved into the others.
LEAST_TOPIC = 0.05
TERM_BITS = 10
TERM_SLOTS = 1 << TERM_BITS
#: Numbers per document that clusters are formed by, random sums of its terms.
DIRECTIONS = 64
LANGUAGE_SLOTS = 64
#: Factor tables of up to so many rows are copied to every task; longer ones are joined by shuffle.
SMALL_TABLE = 100_000
#: Targets are natural shares to this power: below 1 evens the mixture out.
EVENNESS = 0.8
SEED = 17


@dataclass
class Topics:
    """Centres of the topics, weights of the terms and averages of the languages."""

    centres: np.ndarray
    weights: np.ndarray
    averages: np.ndarray

    def points(self, terms: pa.Array, languages: pa.Array) -> np.ndarray:
        """Place of each document among the centres."""
        x = unpacked(terms, TERM_SLOTS) * self.weights - self.averages[language_slots(languages)]
        return x @ np.random.default_rng(SEED).normal(size=(TERM_SLOTS, DIRECTIONS)).astype(np.float32)

    def of(self, terms: pa.Array, languages: pa.Array) -> np.ndarray:
        """Topic number of each document; one without words gets the topic nearest to its language."""
        return nearest(self.points(terms, languages), self.centres)


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def token_view(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of tokens of each text, and length-normalised counts of its hashed token ids."""
    ids, counts = tokenizer(vocabulary).encode(texts)
    slots = (ids * np.uint32(0x9E3779B1)) >> np.uint32(32 - TERM_BITS)
    rows = np.repeat(np.arange(len(texts)) << TERM_BITS, counts)
    view = np.log1p(np.bincount(rows + slots, minlength=len(texts) << TERM_BITS)).reshape(len(texts), TERM_SLOTS)
    # The end id, which every text has, is not counted as a token; its weight will be zero.
    return counts - 1, view / np.maximum(np.sqrt((view * view).sum(axis=1, keepdims=True)), 1e-9)


def language_slots(languages: pa.Array) -> np.ndarray:
    return np.array([zlib.crc32(str(x).encode()) % LANGUAGE_SLOTS for x in languages.to_pylist()], np.int64)


def describe(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, source, lang, tokens, terms`` and the ``draw`` (0 to 1) of every document.

    Null texts count as empty; null sources and languages are one more value.
    Texts are read whole.  Repeated rows have equal draws.
    """
    vocabulary = vocabulary or vocabulary_path()

    def work(batches):
        for batch in text_slices(batches, "text"):
            tokens, view = token_view(batch.column("text"), vocabulary)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "source", "lang", "draw")), pa.array(tokens), packed(view)],
                ["doc_id", "source", "lang", "draw", "tokens", "terms"])

    source = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                         F.col("lang").cast("string").alias("lang"), draw("doc_id", "text").alias("draw"), "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, source string, lang string, draw double, tokens long, terms array<int>")


def fit_topics(described: DataFrame, topics: int = TOPICS) -> Topics:
    """Cluster all described documents (k-means); what reaches the driver is of fixed size."""
    def term_sums(batches):
        total, having = (np.zeros((LANGUAGE_SLOTS, TERM_SLOTS)) for _ in range(2))
        rows = np.zeros(LANGUAGE_SLOTS)
        for batch in batches:
            x, lang = unpacked(batch.column("terms"), TERM_SLOTS), language_slots(batch.column("lang"))
            for slot in np.unique(lang):
                own = x[lang == slot]
                total[slot] += own.sum(axis=0)
                having[slot] += (own > 0).sum(axis=0)
                rows[slot] += len(own)
        # The number of documents goes with the term after the last.
        total, having = np.c_[total, rows], np.c_[having, rows]
        slot, term = np.nonzero(having)
        yield pa.RecordBatch.from_arrays([*map(pa.array, (slot, term, total[slot, term], having[slot, term]))],
                                         ["slot", "term", "total", "having"])

    found = (described.select("lang", "terms").mapInArrow(term_sums, "slot long, term long, total double, having double")
             .groupBy("slot", "term").agg(F.sum("total").alias("total"), F.sum("having").alias("having")).toArrow())
    total, having = np.zeros((2, LANGUAGE_SLOTS, TERM_SLOTS + 1))
    at = found["slot"].to_numpy(), found["term"].to_numpy()
    total[at], having[at] = found["total"].to_numpy(), found["having"].to_numpy()
    rows = having[:, -1:]
    weights = np.log((rows.sum() + 1) / (having[:, :-1].sum(axis=0) + 1)).astype(np.float32)
    averages = (total[:, :-1] / np.maximum(rows, 1) * weights).astype(np.float32)
    fitted = Topics(np.zeros((1, DIRECTIONS), np.float32), weights, averages)

    def places(batches):
        for batch in batches:
            points = fitted.points(batch.column("terms"), batch.column("lang"))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in points], pa.binary())], ["point"])

    points = described.select("lang", "terms").mapInArrow(places, "point binary").checkpoint()
    mark = F.xxhash64("point")
    first = points.groupBy(F.pmod(mark, F.lit(topics)).alias("i")).agg(F.min_by("point", mark).alias("point")).orderBy("i").collect()
    if not first:
        return fitted
    centres = np.array([np.frombuffer(r.point, np.float32) for r in first])

    def cluster_sums(batches):
        total = np.zeros((len(centres), DIRECTIONS + 1))
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column("point").to_pylist()), np.float32).reshape(-1, DIRECTIONS)
            np.add.at(total, nearest(x, centres), np.c_[x, np.ones(len(x))])
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(cluster.ravel()), pa.array(place.ravel()), pa.array(total.ravel())],
                                         ["cluster", "place", "total"])

    for step in range(TOPIC_STEPS):
        sums = (points.mapInArrow(cluster_sums, "cluster long, place long, total double").groupBy("cluster", "place")
                .agg(F.sum("total").alias("total")).orderBy("cluster", "place").toArrow())
        total = sums["total"].to_numpy().reshape(-1, DIRECTIONS + 1)
        sizes = total[:, -1]
        kept = sizes > 0
        if step >= TOPIC_STEPS // 2 and kept.sum() > 1 and sizes.min() < LEAST_TOPIC * sizes.sum():
            kept[sizes.argmin()] = False
        before, centres = centres, (total[kept, :-1] / sizes[kept, None]).astype(np.float32)
        if len(before) == len(centres) and np.allclose(before, centres, atol=1e-5):
            break
    return Topics(centres, weights, averages)


def profile(described: DataFrame, topics: Topics) -> DataFrame:
    """The described documents with their ``topic`` instead of their terms."""
    def work(batches):
        for batch in batches:
            found = pa.array(topics.of(batch.column("terms"), batch.column("lang")).astype(np.int32))
            yield batch.drop_columns(["terms"]).append_column("topic", found)

    kept = described.drop("terms")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    return described.select(*kept.columns, "terms").mapInArrow(work, f"{schema}, topic int")


def draw(*by: str):
    """Column: a number from 0 to 1 that depends on the row's values alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *by), F.lit(1 << 52)) / float(1 << 52)


def code(name):
    """Column: number that stands for a source or language; null has one too."""
    return F.xxhash64(name.cast("string"))


@dataclass
class Mixture:
    """Factors by source and language, as tables of ``code`` and ``factor``, and by topic."""

    sources: DataFrame
    languages: DataFrame
    topics: dict[int, float]

    def with_chance(self, docs: DataFrame, source: str, lang: str) -> DataFrame:
        """``docs``, which has a ``topic``, with the probability of keeping each document as ``chance``."""
        chance = F.coalesce(F.create_map(*[F.lit(x) for pair in self.topics.items() for x in pair])[F.col("topic")],
                            F.lit(1.0)) if self.topics else F.lit(1.0)
        out = docs.withColumn("chance", chance)
        for column, factors in ((source, self.sources), (lang, self.languages)):
            out = (out.withColumn("__code", code(F.col(column)))
                   .join(factors.select(F.col("code").alias("__code"), F.col("factor").alias("__factor")),
                         "__code", "left")
                   .withColumn("chance", F.col("chance") * F.coalesce("__factor", F.lit(1.0)))
                   .drop("__code", "__factor"))
        return out.withColumn("chance", F.least("chance", F.lit(1.0)))


def rake(places: list[np.ndarray], counts: np.ndarray, targets: list[np.ndarray],
         rounds: int = 200) -> list[np.ndarray]:
    """Factors per axis that give the counted cells the target share along every axis.

    ``places`` has the category of each cell for every axis.  Categories
    without tokens keep the factor 1.  If the targets contradict each other,
    those of the last axis are met.
    """
    factors = [np.ones(len(target)) for target in targets]
    mixed = counts.astype(float)
    for _ in range(rounds):
        worst = 0.0
        for axis, (place, target) in enumerate(zip(places, targets, strict=True)):
            have = np.bincount(place, mixed, len(target))
            change = np.where(have > 0, target * have.sum() / np.maximum(have, 1e-300), 1.0)
            worst = max(worst, float(np.abs(change - 1)[have > 0].max(initial=0)))
            factors[axis] = factors[axis] * change
            mixed = mixed * change[place]
        if worst < 1e-9:
            break
    return factors


def evened(counts: np.ndarray, power: float) -> np.ndarray:
    """Shares to a power, made to sum to 1 along the last axis."""
    share = np.where(counts > 0, counts / max(counts.sum(), 1e-300), 0) ** power * (counts > 0)
    return share / np.maximum(share.sum(axis=-1, keepdims=True), 1e-300)


def plan_mixture(profiled: DataFrame, evenness: float = EVENNESS, sources: dict[str, float] | None = None,
                 languages: dict[str, float] | None = None) -> Mixture:
    """Fit the factors to target shares of tokens.

    ``sources`` and ``languages`` give target shares by name; names missing
    there divide what is left in their natural proportion.  Without them the
    targets are the natural shares to the power ``evenness``.  Topics are
    evened out within each language.  Every source and language has its own
    target, however small; the driver holds four numbers for each combination
    of source, language and topic that occurs.
    """
    spark = profiled.sparkSession
    cells = (profiled.groupBy(code(F.col("source")).alias("source"), code(F.col("lang")).alias("lang"), "topic")
             .agg(F.sum("tokens").alias("n")).toArrow().sort_by([("source", "ascending"), ("lang", "ascending"),
                                                                 ("topic", "ascending")]))
    n, topic = cells["n"].to_numpy().astype(float), cells["topic"].to_numpy().astype(np.int64)
    topics = int(topic.max(initial=0)) + 1
    (source_codes, source), (lang_codes, lang) = (np.unique(cells[c].to_numpy(), return_inverse=True)
                                                  for c in ("source", "lang"))

    def target(codes: np.ndarray, place: np.ndarray, given: dict | None) -> np.ndarray:
        have = np.bincount(place, n, len(codes))
        if not given:
            return evened(have, evenness)
        names = spark.createDataFrame(list(given.items()), "name string, share double")
        shares = {r.code: r.share for r in names.select(code(F.col("name")).alias("code"), "share").collect()}
        rest = np.array([0.0 if c in shares else x for c, x in zip(codes.tolist(), have, strict=True)])
        left = max(0.0, 1 - sum(given.values()))
        wanted = np.array([shares.get(c, 0.0) for c in codes.tolist()]) + left * rest / max(rest.sum(), 1e-300)
        return wanted * (have > 0) / max((wanted * (have > 0)).sum(), 1e-300)

    def table(codes: np.ndarray, factors: np.ndarray) -> DataFrame:
        out = spark.createDataFrame(pa.table({"code": pa.array(codes, pa.int64()), "factor": factors}))
        return F.broadcast(out) if len(codes) <= SMALL_TABLE else out

    by_language, by_source = target(lang_codes, lang, languages), target(source_codes, source, sources)
    within = np.bincount(lang * topics + topic, n, len(lang_codes) * topics).reshape(-1, topics)
    by_topic = by_language @ evened(within, evenness)
    factors = rake([topic, lang, source], n, [by_topic, by_language, by_source])
    chance = factors[0][topic] * factors[1][lang] * factors[2][source]
    factors[0] = factors[0] / chance[n > 0].max(initial=1e-300)
    return Mixture(table(source_codes, factors[2]), table(lang_codes, factors[1]), dict(enumerate(factors[0].tolist())))


def sample_profile(profiled: DataFrame, mixture: Mixture) -> DataFrame:
    """The profile with each document's ``chance`` and whether it is ``sampled``."""
    return (mixture.with_chance(profiled, "source", "lang")
            .withColumn("sampled", F.col("draw") < F.col("chance")).drop("draw"))


def mix_documents(docs: DataFrame, topics: Topics, mixture: Mixture, vocabulary: str | None = None) -> DataFrame:
    """The sampled rows of ``docs`` (``doc_id, text, source, lang`` and others) with all their columns.

    Equal rows are drawn alike.
    """
    vocabulary = vocabulary or vocabulary_path()
    names = docs.columns
    text, lang = names.index("text"), names.index("lang")
    wide = docs.toDF(*[f"c{i}" for i in range(len(names))])

    def work(batches):
        for batch in text_slices(batches, f"c{text}"):
            found = topics.of(packed(token_view(batch.column(text), vocabulary)[1]), batch.column(lang))
            yield batch.append_column("topic", pa.array(found.astype(np.int32)))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in wide.schema) + ", topic int"
    found = mixture.with_chance(wide.mapInArrow(work, schema), f"c{names.index('source')}", f"c{lang}")
    chosen = draw(f"c{names.index('doc_id')}", f"c{text}") < F.col("chance")
    return found.where(chosen).drop("topic", "chance").toDF(*names)
