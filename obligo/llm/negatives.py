"""Hard negatives: rows that look like an anchor's own kind but carry another label.

An anchor's positives are its best matches of the same label.  For each of them,
the hard negatives are the best matches of other labels whose score lies in a
window below the positive's score.

All scores are exact integer inner products.  Anchors are taken in blocks of
bounded size that every task receives, and the stored vectors stream past them
in tiles, so no vector is copied or moved to meet its anchors.  The product of a
block and a tile is computed by Strassen's recursion.  A task keeps the best
matches in bounded heaps, which are merged over all tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obligo.llm.grammar import fresh_folder

SCALE = 256
#: Anchors that one pass over the vectors serves, and vectors of a tile.
BLOCK_ANCHORS = 4096
TILE_ROWS = 1024
#: Matrices with a side up to this are multiplied directly.
SMALL_SIDE = 32
LOWEST = -2 ** 63
HIGHEST = 2 ** 63 - 1


def whole_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component, a row per vector, filled up with zeros.

    Numbers too large for 64-bit products become Python integers.
    """
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    starts = np.cumsum(sizes) - sizes
    at = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(starts, sizes)
    wide = len(values) and np.abs(values).max() ** 2 * width >= 2.0 ** 62
    out = np.zeros((len(sizes), width), object if wide else np.int64)
    out[at] = [int(x) for x in values] if wide else values.astype(np.int64)
    return out


def small_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer matrix product, in floating point where that is exact."""
    if a.dtype == b.dtype == np.int64:
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        if largest < 2 ** 53:
            return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of two integer matrices with seven half-size products instead of eight.

    Odd sides are padded with zeros.  Sums are exact: 64-bit integers wrap, and
    the result is right if it fits.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL_SIDE:
        return small_product(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    both = strassen(a11 + a22, b11 + b22)
    lower = strassen(a21 + a22, b11)
    right = strassen(a11, b12 - b22)
    left = strassen(a22, b21 - b11)
    upper = strassen(a11 + a12, b22)
    out = np.empty((2 * i, 2 * k), both.dtype)
    out[:i, :k] = both + left - upper + strassen(a12 - a22, b21 + b22)
    out[:i, k:] = right + upper
    out[i:, :k] = lower + left
    out[i:, k:] = both - lower + right + strassen(a21 - a11, b11 + b12)
    return out[:rows, :columns]


def scores_of(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """All inner products; those beyond 64 bits count as the nearest 64-bit number."""
    if object in (anchors.dtype, rows.dtype):
        exact = strassen(anchors.astype(object), rows.T.astype(object))
        return np.clip(exact, LOWEST + 1, HIGHEST).astype(np.int64)
    return strassen(anchors, rows.T)


class Heaps:
    """The ``size`` best (score, id) pairs of many slots; of equal scores the smaller id is better."""

    def __init__(self, slots: int, size: int):
        self.size = size
        self.slot = self.score = self.id = np.empty(0, np.int64)
        #: A lower score cannot enter a full heap.
        self.floor = np.full(slots, LOWEST + 1)

    def offer(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take the best of a tile: ``scores`` has a row for each of ``slots``, ``LOWEST`` for pairs that don't count."""
        least = self.floor[slots]
        if scores.shape[1] > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=1)[:, -self.size])
        row, column = np.nonzero(scores >= least[:, None])
        if len(row):
            self.merge(slots[row], scores[row, column], ids[column])

    def merge(self, slot: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        slot, score, vec_id = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.id, vec_id)))
        order = np.lexsort((vec_id, -score, slot))
        slot, score, vec_id = slot[order], score[order], vec_id[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = rank < self.size
        self.slot, self.score, self.id = slot[kept], score[kept], vec_id[kept]
        full = rank == self.size - 1
        self.floor[slot[full]] = score[full]

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.slot, self.score, self.id)],
                                          ["slot", "score", "vec_id"])


HEAP_ROW = "slot long, score long, vec_id long"


def merged(heaps: DataFrame, size: int) -> DataFrame:
    """The best pairs of each slot over all tasks, with their ``rank`` from 1."""
    best = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return heaps.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)


def tiles(batches, width: int):
    """Ids, labels and whole-number vectors of at most ``TILE_ROWS`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_ROWS):
            part = batch.slice(start, TILE_ROWS)
            yield (part.column("vec_id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False),
                   whole_matrix(part.column("vector"), width))


def mine_negatives(vectors: DataFrame, anchors, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Hard negatives of each vector that the condition ``anchors`` selects.

    ``anchors`` is a function from the id column to a condition.  Components
    become ``floor(256 x)``.  An anchor's ``positives`` are its best other rows of
    the same label, all if there are fewer.  For each, the best ``negatives``
    rows of other labels are returned whose score lies between the two
    percentages of the positive's score; a positive with a negative score has
    none.  Ties go to the smaller id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows with a null id, label or vector, or a null or
    non-finite component, take no part.  Of rows that repeat an id, the one with
    the least label and vector counts.  Shorter vectors are filled up with zeros.
    Products beyond 64 bits count as the nearest 64-bit number.  An empty table
    gives an empty result.  Other input columns are not read.
    """
    spark = vectors.sparkSession
    low, high = window

    def sound(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    stored = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).alias("label"),
                             F.col(vector_column).alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                     & F.forall("vector", sound))
              .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select("vec_id", "row.label", "row.vector").checkpoint())
    width = stored.agg(F.max(F.size("vector"))).first()[0] or 0
    asked = stored.where(anchors(F.col("vec_id")))
    blocks = -(-asked.count() // BLOCK_ANCHORS)
    if not blocks:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    folder = fresh_folder(spark, "negatives")
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not own.num_rows:
            continue
        own = own.to_batches()[0]
        ids, labels = own.column("vec_id").to_numpy(), own.column("label").to_numpy(zero_copy_only=False)
        shared = spark.sparkContext.broadcast((ids, labels, whole_matrix(own.column("vector"), width)))

        def same_label(batches, shared=shared):
            ids, labels, points = shared.value
            heaps = Heaps(len(ids), positives)
            for tile_ids, tile_labels, rows in tiles(batches, width):
                for label in np.intersect1d(labels, tile_labels):
                    slots, members = np.flatnonzero(labels == label), np.flatnonzero(tile_labels == label)
                    scores = scores_of(points[slots], rows[members])
                    scores[ids[slots][:, None] == tile_ids[members]] = LOWEST
                    heaps.offer(slots, scores, tile_ids[members])
            yield heaps.batch()

        # At most ``positives`` rows for each anchor of the block.
        found = merged(stored.mapInArrow(same_label, HEAP_ROW), positives).toArrow()
        matched = [found[c].to_numpy().astype(np.int64) for c in ("slot", "score", "vec_id")]
        limits = [np.array([max(LOWEST + 1, min(HIGHEST, x)) for x in side], np.int64) for side in (
            [-(-low * int(p) // 100) for p in matched[1]], [high * int(p) // 100 for p in matched[1]])]
        pairs = spark.sparkContext.broadcast((matched[0], *limits))

        def other_labels(batches, shared=shared, pairs=pairs):
            ids, labels, points = shared.value
            anchor, least, most = pairs.value
            heaps = Heaps(len(anchor), negatives)
            for tile_ids, tile_labels, rows in tiles(batches, width):
                scores = scores_of(points, rows)
                scores[labels[:, None] == tile_labels] = LOWEST
                for slots in np.array_split(np.arange(len(anchor)), -(-len(anchor) // len(ids)) or 1):
                    own = scores[anchor[slots]]
                    own[(own < least[slots, None]) | (own > most[slots, None])] = LOWEST
                    heaps.offer(slots, own, tile_ids)
            yield heaps.batch()

        names = pa.table({"slot": np.arange(len(matched[0])), "anchor_id": ids[matched[0]],
                          "positive_id": matched[2], "positive_score": matched[1]})
        (merged(stored.mapInArrow(other_labels, HEAP_ROW), negatives)
         .join(F.broadcast(spark.createDataFrame(names)), "slot")
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={block}"))
        shared.unpersist()
        pairs.unpersist()
    return spark.read.parquet(folder).drop("block")
