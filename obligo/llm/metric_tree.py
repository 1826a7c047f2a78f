"""Exact top-k search by inner product in a metric tree over the cluster.

With one more component, chosen so that all stored vectors have equal length,
the largest inner product becomes the smallest Euclidean distance, and the
triangle inequality holds.  The tree has three levels:

* cells around up to ``CELLS`` pivots from a bounded sample, each with its
  covering radius; large cells are split over several pages;
* pages, the unit that a task loads;
* leaves inside a page, with a pivot, a radius, the distance to the cell's
  pivot and the distances of their members.

A query first searches its own page.  The k-th best score found there rules out
every cell that lies too far away; the query is then sent to the remaining
pages only.  Inside a page, leaves are visited best first, and stored
distances rule out leaves and members before their own distance is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obligo.llm.batches import hashed_sample

CELLS = 256
PAGE_ROWS = 4096
LEAF_ROWS = 64
#: Queries that one task searches a page for.
BLOCK_QUERIES = 4096
SCALE = 256


def whole_numbers(vector: list[float], width: int) -> np.ndarray:
    """``floor(SCALE * x)`` of every component; missing ones at the end are 0."""
    out = np.zeros(width)
    out[:len(vector)] = np.floor(SCALE * np.asarray(vector, float))
    return out


def exact_products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products, by floating point only while that is exact."""
    if np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2 ** 53:
        return (rows @ query).astype(np.int64)
    most = 2 ** 63 - 1
    return np.array([max(-most, min(most, sum(int(a) * int(b) for a, b in zip(row, query, strict=True))))
                     for row in rows], np.int64)


class Space:
    """Distances between stored vectors and queries; ``longest`` is the greatest squared length."""

    def __init__(self, longest: float):
        self.longest = longest
        self.slack = 1e-9 * (longest + 1)

    def lifted(self, rows: np.ndarray) -> np.ndarray:
        """Stored vectors with the component that makes them equally long."""
        rest = np.sqrt(np.maximum(0, self.longest - (rows * rows).sum(axis=1)))
        return np.c_[rows, rest]

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of all lifted rows of ``a`` to all of ``b``."""
        square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
        return np.sqrt(np.maximum(0, square))

    def reach(self, query: np.ndarray, score: float) -> float:
        """Distance beyond which no stored vector has this score."""
        square = (query * query).sum() + self.longest - 2 * score
        return float(np.sqrt(max(0, square) + self.slack) + np.sqrt(self.slack))


class Page:
    """The leaves of one page."""

    def __init__(self, space: Space, pivot: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids)
        self.space, self.ids, self.rows = space, ids[order], rows[order]
        lifted = space.lifted(self.rows)
        heads = lifted[::LEAF_ROWS]
        away = space.between(lifted, heads)
        leaf = away.argmin(axis=1)
        self.members = [np.flatnonzero(leaf == i) for i in range(len(heads))]
        filled = [i for i, m in enumerate(self.members) if len(m)]
        self.members = [self.members[i] for i in filled]
        self.pivots = heads[filled]
        self.member_distance = [away[m, i] for m, i in zip(self.members, filled, strict=True)]
        self.radius = np.array([d.max() for d in self.member_distance])
        self.parent = pivot
        self.parent_distance = space.between(self.pivots, pivot[None])[:, 0]

    def search(self, own: int, query: np.ndarray, k: int, floor: float | None) -> list[tuple[int, int]]:
        """The best (score, id) pairs, at most ``k``; scores below ``floor`` may be left out."""
        limit = np.inf if floor is None else self.space.reach(query, floor)
        point = np.r_[query, 0.0]
        from_parent = np.sqrt(((point - self.parent) ** 2).sum())
        near = np.flatnonzero(np.abs(from_parent - self.parent_distance) - self.radius <= limit)
        distance = self.space.between(point[None], self.pivots[near])[0]
        least = distance - self.radius[near]
        best: list[tuple[int, int]] = []
        for i in np.argsort(least, kind="stable"):
            if least[i] > limit:
                break
            leaf = near[i]
            members = self.members[leaf][np.abs(distance[i] - self.member_distance[leaf]) <= limit]
            members = members[self.ids[members] != own]
            scores = exact_products(self.rows[members], query)
            best += zip((-scores).tolist(), self.ids[members].tolist(), strict=True)
            best = sorted(best)[:k]
            if len(best) == k:
                limit = min(limit, self.space.reach(query, -best[-1][0]))
        return [(-score, vec) for score, vec in best]


def top_k(vectors: DataFrame, queries, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` best other vectors for each vector that the condition ``queries`` selects.

    ``queries`` is a function from the id column to a condition.  Components
    become ``floor(256 x)``; scores are integer inner products.  Returns
    ``query_id, rank, vec_id, score``; ties go to the smaller id.  Rows with a
    null id, a null vector, or a null or non-finite component take no part.  Of
    rows that repeat an id, the least vector counts.  Shorter vectors are
    filled up with zeros.
    """
    def sound(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    valid = (vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
             .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", sound))
             .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    width = valid.agg(F.max(F.size("vector"))).first()[0]
    found = "query_id long, rank int, vec_id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], found)

    def numbers(batches):
        for batch in batches:
            rows = np.array([whole_numbers(v, width) for v in batch.column("vector").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array([r.tobytes() for r in rows]), pa.array((rows * rows).sum(axis=1))],
                ["vec_id", "vector", "square"])

    points = valid.mapInArrow(numbers, "vec_id long, vector binary, square double").checkpoint()
    space = Space(points.agg(F.max("square")).first()[0])
    sample = sorted({bytes(r.vector) for r in hashed_sample(points, CELLS, "vector").select("vector")
                     .distinct().limit(2 * CELLS).collect()}) or [bytes(points.first().vector)]
    pivots = space.lifted(np.array([np.frombuffer(v) for v in sample]))

    def cells(batches):
        for batch in batches:
            rows = np.array([np.frombuffer(v) for v in batch.column("vector").to_pylist()])
            away = space.between(space.lifted(rows), pivots)
            cell = away.argmin(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(cell.astype(np.int32)),
                 pa.array(away[np.arange(len(cell)), cell])], ["vec_id", "vector", "cell", "away"])

    # Of equal vectors only the k + 1 smallest ids can be among the best k others.
    same = Window.partitionBy("vector").orderBy("vec_id")
    unlike = points.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
    stored = unlike.select("vec_id", "vector").mapInArrow(
        cells, "vec_id long, vector binary, cell int, away double").checkpoint()
    summary = stored.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius")).collect()
    pages = np.zeros(len(pivots), int)
    radius = np.zeros(len(pivots))
    for r in summary:
        pages[r.cell], radius[r.cell] = -(-r.rows // PAGE_ROWS), r.radius
    first_page = np.cumsum(pages) - pages

    asked = points.where(queries(F.col("vec_id"))).select("vec_id", "vector")
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    place = F.lit([int(x) for x in first_page])[F.col("cell")] + F.pmod(
        F.xxhash64("vec_id"), F.lit([int(max(1, x)) for x in pages])[F.col("cell")]).cast("int")
    leaves = stored.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                           place.alias("page"), "cell", "vec_id", "vector")

    def requests(batches):
        """Pages that a query still has to visit: its nearest one, or with a floor all others in reach."""
        for batch in batches:
            out = []
            for vec_id, vector, floor, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query = np.frombuffer(vector)
                away = space.between(np.r_[query, 0.0][None], pivots)[0]
                if seen is None:
                    cell = int(np.where(pages > 0, away, np.inf).argmin())
                    visit = [int(first_page[cell] + vec_id % pages[cell])]
                else:
                    limit = np.inf if floor is None else space.reach(query, floor)
                    visit = [int(first_page[c] + i) for c in np.flatnonzero(away - radius <= limit)
                             for i in range(pages[c])]
                out.append([p for p in visit if p != seen])
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), batch.column("floor"),
                 pa.array(out, pa.list_(pa.int32()))], ["vec_id", "vector", "floor", "pages"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {name: [] for name in ("query_id", "page", "vec_id", "score")}
        if left.num_rows and right.num_rows:
            rows = np.array([np.frombuffer(v) for v in right["vector"].to_pylist()])
            page = Page(space, pivots[right["cell"][0].as_py()], right["vec_id"].to_numpy(), rows)
            number = right["page"][0].as_py()
            for query_id, vector, floor in zip(*(left[c].to_pylist() for c in ("vec_id", "vector", "floor")),
                                               strict=True):
                for score, vec_id in page.search(query_id, np.frombuffer(vector), k, floor):
                    for name, value in zip(out, (query_id, number, vec_id, score), strict=True):
                        out[name].append(value)
        return pa.table({name: pa.array(values, pa.int32() if name == "page" else pa.int64())
                         for name, values in out.items()})

    def visited(rows: DataFrame) -> DataFrame:
        sent = (rows.mapInArrow(requests, "vec_id long, vector binary, floor long, pages array<int>")
                .select("vec_id", "vector", "floor", F.explode("pages").alias("page"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")))
        return (sent.groupBy("page", "block").cogroup(leaves.groupBy("page", "block"))
                .applyInArrow(search, "query_id long, page int, vec_id long, score long"))

    first = visited(asked.withColumns({"floor": F.lit(None).cast("long"), "seen": F.lit(None).cast("int")})
                    ).checkpoint()
    known = first.groupBy("query_id").agg(
        F.when(F.count(F.lit(1)) == k, F.min("score")).alias("floor"), F.max("page").alias("seen"))
    again = (asked.join(known, F.col("vec_id") == F.col("query_id"), "left")
             .select("vec_id", "vector", "floor", F.coalesce("seen", F.lit(-1)).alias("seen")))
    every = first.unionByName(visited(again))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
