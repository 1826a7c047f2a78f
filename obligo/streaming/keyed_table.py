"""A keyed table on plain Parquet that takes upserts idempotently.

Each upsert writes only its own rows, as ``v=<n>``; readers take the newest row
of every key.  After every few upserts the newest rows are also written as one
full copy, ``full=<n>``, so that a read never gathers many small pieces.
Applying an upsert again writes the same piece again and changes nothing, so a
streaming ``foreachBatch`` may be replayed after a failure.  Pieces are written
by Spark tasks in parallel and only listed, never read, by the driver.
Superseded pieces stay until the folder's owner removes them, because a reader
may still be using them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "_version"
#: Upserts between two full copies.
FULL_COPY_AFTER = 10


class KeyedTable:
    """``newest`` picks one row per key from rows with a ``_version``; by default the last upsert wins."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 newest: Callable[[DataFrame], DataFrame] | None = None):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.newest = newest or self.last_upsert

    def last_upsert(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in (*self.keys, VERSION)]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), VERSION).alias("_row"))
                .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values]))

    def pieces(self, kind: str) -> list[int]:
        """Numbers of the complete ``v`` or ``full`` pieces, ascending."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [status.getPath() for status in fs.listStatus(root)]
        return sorted(int(p.getName().partition("=")[2]) for p in names if p.getName().startswith(f"{kind}=")
                      and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))

    def read(self) -> DataFrame | None:
        """The newest row of every key, or None before the first upsert."""
        full = self.pieces("full")[-1:]
        parts = [("full", n) for n in full] + [("v", n) for n in self.pieces("v") if not full or n > full[0]]
        rows = None
        for kind, n in parts:
            part = self.spark.read.parquet(f"{self.path}/{kind}={n}").withColumn(VERSION, F.lit(n))
            columns = part.columns
            rows = part if rows is None else rows.unionByName(part)
        return None if rows is None else self.newest(rows).select(*[c for c in columns if c != VERSION])

    def upsert(self, updates: DataFrame, version: int) -> None:
        """Write ``updates`` as upsert number ``version``, replacing an earlier attempt at it."""
        updates.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        full = self.pieces("full")
        if len([n for n in self.pieces("v") if not full or n > full[-1]]) > FULL_COPY_AFTER:
            self.read().write.mode("overwrite").parquet(f"{self.path}/full={version}")

    def next_version(self) -> int:
        versions = self.pieces("v")
        return versions[-1] + 1 if versions else 0
