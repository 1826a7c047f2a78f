"""Mergeable summaries kept per load, from which any range of loads is answered.

A load's rows are read once, when its summary is written.  Theta sketches stand for
sets of keys and KLL sketches for distributions of numbers; both merge without
the rows.  The ranges that begin at one load are merged one after another, so
answering all ranges of n loads takes n * n / 2 merges of small sketches.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Log2 of the keys that a set sketch holds: standard error 0.8%, 128 KB at most.
KEYS_LOG2 = 14
# Size of a distribution sketch: rank error about 0.2%.
RANKS = 1600


def key_set(key: str) -> Column:
    """Aggregate: sketch of the distinct values of ``key``."""
    return F.theta_sketch_agg(key, KEYS_LOG2)


def add_summaries(rows: DataFrame, load: str, path: str, *summaries: Column) -> None:
    """Append one summary row for each value of ``load`` in ``rows`` that ``path`` does not have yet.

    Only rows of new loads are read in full; stored summaries are never rewritten.
    """
    known = stored_loads(rows.sparkSession, path, load)
    new = rows.where(~F.col(load).isin(known)) if known else rows
    new.groupBy(load).agg(*summaries).write.mode("append").parquet(path)


def stored_loads(spark: SparkSession, path: str, load: str) -> list[int]:
    """The loads that have a summary, in order; none if nothing was written yet."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(r[0] for r in stored.select(load).collect())


def load_ranges(stored: DataFrame, load: str, start: str) -> tuple[DataFrame, Window]:
    """Every summary once for each range start up to it, and the window that holds a range up to its row."""
    loads = sorted(r[0] for r in stored.select(load).collect())
    starts = F.explode(F.filter(F.lit(loads) if loads else F.array().cast("array<int>"), lambda x: x <= F.col(load)))
    return stored.withColumn(start, starts), (Window.partitionBy(start).orderBy(load)
                                              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
