"""Lookup joins that stay balanced when a few keys hold much of the data.

A lookup side holds at most one row per key (a latest snapshot, a latest
label).  The other side may be very skewed: one corporate customer can own a
large share of all obligations, so a plain shuffle join on the customer id
sends that share to a single task.  ``lookup_joins`` estimates the share of each
key from a sample.  A key with more rows than a task should get is spread over
as many tasks as its share asks for, and its lookup rows are copied to them.
At most one key per task can qualify, so the list is small and travels in the
plan as a literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is spread once it fills this many tasks' worth of rows.
FULL_TASKS = 2.0


def key_hash(df: DataFrame, keys: list[str], types: dict | None = None) -> Column:
    """One number for a key; ``types`` aligns the columns of another table.

    Two keys with the same number are spread alike on both sides, which
    changes no result.
    """
    types = types or {f.name: f.dataType for f in df.schema.fields}
    return F.xxhash64(*[F.col(k).cast(types[k]) for k in keys])


def hot_keys(df: DataFrame, keys: list[str], tasks: int | None = None, sample_fraction: float = 0.02,
             min_sampled: int = 50, seed: int = 17) -> dict[int, int]:
    """Hashes of the keys to spread, each with its number of tasks.

    The rows of a key go to ``ceil(share * tasks)`` tasks, where ``tasks`` is by
    default the number of shuffle partitions.  A key must appear
    ``min_sampled`` times in the sample, so small inputs keep the plain join.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = df.select(key_hash(df, keys).alias("h")).sample(fraction=sample_fraction, seed=seed)
    counts = sample.groupBy("h").count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    least = max(FULL_TASKS * total / tasks, min_sampled)
    return {r.h: math.ceil(r["count"] / total * tasks) for r in counts.where(F.col("count") >= least).collect()}


def tasks_of(h: Column, hot: dict[int, int]) -> Column:
    """Number of tasks for the rows of a key, 1 for all but the hot ones."""
    known = F.create_map(*[x for key, n in sorted(hot.items()) for x in (F.lit(key), F.lit(n))])
    return F.coalesce(F.try_element_at(known, h), F.lit(1))


def lookup_joins(df: DataFrame, lookups: list[DataFrame], keys: list[str], how: str = "left",
                 salt_by: str = "src_seq", hot_from: DataFrame | None = None, **sampling) -> DataFrame:
    """Join ``df`` to several lookup tables, each unique on ``keys``.

    ``how`` is ``'left'``, ``'inner'``, ``'left_semi'`` or ``'left_anti'``.
    Rows of hot keys are spread by a hash of ``salt_by`` and every join runs on
    (keys, salt), so the left side is shuffled once for the whole chain.  The
    result equals the plain joins.  ``hot_from`` is a cheaper DataFrame with the
    same key distribution (such as the filtered source scan ``df`` derives
    from) to sample instead of ``df``; ``sampling`` goes to ``hot_keys``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    hot = hot_keys(df if hot_from is None else hot_from.withColumns({k: F.col(k).cast(types[k]) for k in keys}),
                   keys, **sampling)
    if not hot:
        for lookup in lookups:
            df = df.join(lookup, keys, how)
        return df
    out = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), tasks_of(key_hash(df, keys), hot)).cast("int"))
    for lookup in lookups:
        copies = F.sequence(F.lit(0), tasks_of(key_hash(lookup, keys, types), hot) - 1)
        out = out.join(lookup.withColumn("_salt", F.explode(copies)), [*keys, "_salt"], how)
    return out.drop("_salt")


def lookup_join(df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left", **options) -> DataFrame:
    """Join ``df`` to one lookup table unique on ``keys``; see ``lookup_joins``."""
    return lookup_joins(df, [lookup], keys, how, **options)
