"""Seeded, repeatable exact-size splits and stratified folds.

Rows are ordered by a seeded 64-bit hash of a unique key, so an assignment
depends only on the seed and the key, never on partitioning.  A part is the
rows between two cut-off hashes; marking a row is a comparison, and the rows
themselves are neither shuffled nor sorted.  The exact cut-offs come from
counting keys per hash range, ever finer around the wanted ranks.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 12
#: Hash ranges with at most this many keys are read to find the exact cut-off.
READ_KEYS = 10_000


def order_of(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(key))


def cut_offs(keys: DataFrame, key: str, seed: int, ranks: dict, stratum: str | None = None) -> dict:
    """(hash, key) of the row at each wanted rank, in seeded hash order.

    ``ranks`` maps each value of ``stratum`` (None without strata) to 0-based
    ranks.  Returns a dictionary from (stratum value, rank) to the pair.
    """
    group = F.col(stratum) if stratum else F.lit(None).cast("int")
    rows = keys.select(group.alias("s"), order_of(key, seed).alias("h"), F.col(key).alias("k"))
    # What is still open: stratum, rank, range prefix and the rank of the range's first row.
    open_ = [(s, rank, None, 0) for s, wanted in ranks.items() for rank in wanted]
    found: dict = {}
    bits = 0
    while open_:
        finer = min(BITS, 64 - bits)
        inside = rows
        if bits:
            parents = sorted({prefix for _, _, prefix, _ in open_})
            inside = rows.where(F.shiftright("h", 64 - bits).isin(parents))
        bits += finer
        counts: dict = {}
        for r in inside.groupBy("s", F.shiftright("h", 64 - bits).alias("b")).count().collect():
            counts.setdefault(r.s, []).append((r.b, r["count"]))
        narrowed = []
        for s, rank, prefix, before in open_:
            for b, n in sorted(counts[s]):
                if prefix is not None and b >> finer != prefix:
                    continue
                if before + n > rank:
                    narrowed.append((s, rank, b, before, n))
                    break
                before += n
        small = [x for x in narrowed if x[4] <= READ_KEYS or bits == 64]
        if small:
            held: dict = {}
            for r in rows.where(F.shiftright("h", 64 - bits).isin(sorted({x[2] for x in small}))).collect():
                held.setdefault((r.s, r.h >> (64 - bits)), []).append((r.h, r.k))
            for s, rank, b, before, _ in small:
                found[s, rank] = sorted(held[s, b])[rank - before]
        open_ = [x[:4] for x in narrowed if x not in small]
    return found


def before_cut(key: str, seed: int, cut: tuple) -> Column:
    """Whether a row comes before the row at a cut-off."""
    h = order_of(key, seed)
    return (h < F.lit(cut[0])) | ((h == F.lit(cut[0])) & (F.col(key) < F.lit(cut[1])))


def split_condition(keys: DataFrame, key: str, test_share: float = 0.2, seed: int = 123) -> Column:
    """Condition that marks exactly ceil(test_share * N) of the N unique keys."""
    share = Fraction(test_share).limit_denominator(1_000_000)
    n = keys.count()
    wanted = -(-n * share.numerator // share.denominator)
    if wanted in (0, n):
        return F.lit(wanted > 0)
    return before_cut(key, seed, cut_offs(keys, key, seed, {None: [wanted]})[None, wanted])


def fold_column(keys: DataFrame, key: str, label: str, k: int = 5, seed: int = 124) -> Column:
    """Fold 0 to k-1 of each row; per label value, fold sizes differ by at most one key."""
    sizes = {r[label]: r["count"] for r in keys.groupBy(label).count().collect()}
    starts = {y: [n * f // k for f in range(1, k)] for y, n in sizes.items()}
    cuts = cut_offs(keys, key, seed, {y: sorted({r for r in ranks if r < sizes[y]}) for y, ranks in starts.items()},
                    label)
    fold = F.lit(None).cast("int")
    for y, ranks in starts.items():
        number = F.lit(0)
        for rank in ranks:
            passed = ~before_cut(key, seed, cuts[y, rank]) if (y, rank) in cuts else F.lit(False)
            number = number + passed.cast("int")
        fold = F.when(F.col(label).eqNullSafe(F.lit(y)), number).otherwise(fold)
    return fold


def exact_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 123,
                split_col: str = "split") -> DataFrame:
    """Label rows 'test' or 'train' with exactly ceil(test_share * N) test rows."""
    test = split_condition(df.select(key).checkpoint(), key, test_share, seed)
    return df.withColumn(split_col, F.when(test, F.lit("test")).otherwise(F.lit("train")))


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 124,
                     fold_col: str = "fold") -> DataFrame:
    """Assign folds 0..k-1 so that, for each label value, fold sizes differ by at most one."""
    return df.withColumn(fold_col, fold_column(df.select(key, label).checkpoint(), key, label, k, seed))
