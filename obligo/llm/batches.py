"""Helpers shared by the operators: sized batches, samples, ordered buckets."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text bytes that one step of a task works on; bounds a Python worker's memory.
SLICE_BYTES = 4 << 20
#: Rows of a step at most, for work whose memory grows with rows and not with text.
SLICE_ROWS = 2048


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES, rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``limit`` bytes of text and at most ``rows`` rows.

    A single longer text stays whole, in a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(text_bytes(batch.column(column)))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + limit, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> np.ndarray:
    """UTF-8 length of each text, null as 0."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def packed(rows: np.ndarray) -> pa.ListArray:
    """The numbers of each row that are not zero, each as its place (below 32,768) and half-precision value."""
    row, place = np.nonzero(rows)
    values = rows[row, place].astype(np.float16).view(np.uint16)
    ends = np.cumsum(np.bincount(row, minlength=len(rows)))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(place.astype(np.int32) << 16 | values))


def unpacked(rows: pa.ListArray, width: int) -> np.ndarray:
    """Rows of ``width`` numbers from their packed form."""
    codes = rows.flatten().to_numpy()
    out = np.zeros((len(rows), width), np.float32)
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows).to_numpy())
    out[row, codes >> 16] = (codes & 0xFFFF).astype(np.uint16).view(np.float16)
    return out


def hashed_sample(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """About ``rows`` rows chosen by a hash of the named columns, all if there are fewer."""
    total = df.count()
    if total <= rows:
        return df
    scale = 1 << 40
    chosen = F.pmod(F.xxhash64(*by), F.lit(scale)) < F.lit(int(scale * rows / total))
    return df.where(chosen)


def bucket_starts(df: DataFrame, key: str, rows_per_bucket: int) -> list:
    """First key of each of the ordered buckets that ``df`` is cut into.

    The keys are approximate quantiles, so buckets hold about
    ``rows_per_bucket`` rows; the list has one entry per bucket.
    """
    rows = df.count()
    at_least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(1, min(max(at_least, -(-rows // rows_per_bucket)), rows // 16))
    marks = [i / buckets for i in range(1, buckets)]
    if not marks:
        return []
    found = df.agg(F.percentile_approx(key, marks, max(10_000, 20 * buckets))).first()[0]
    return sorted(set(found or []))


def bucket_of(key: str, starts: list):
    """Column: number of the bucket that holds a key; null keys go to bucket 0.

    Two levels of marks keep the work per row near the square root of the
    number of buckets.
    """
    if not starts:
        return F.lit(0)
    width = math.isqrt(len(starts)) + 1
    groups = [starts[i:i + width] for i in range(0, len(starts), width)]

    def passed(marks):
        return F.size(F.filter(marks, lambda x: x <= F.col(key)))

    group = passed(F.lit([g[0] for g in groups]))
    inside = passed(F.element_at(F.lit(groups), group))
    return F.when(F.col(key) >= starts[0], (group - 1) * width + inside).otherwise(0)
