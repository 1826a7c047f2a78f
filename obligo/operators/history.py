"""Per-key history operators: latest or first row, date lists, month gaps, cadence.

Latest/first-row selection is written as an aggregation (``max_by`` /
``min_by`` over a struct of the row) rather than a window: Spark then
pre-aggregates on the map side, so a key that holds a large share of the
rows reaches the final aggregation as one row per input partition instead
of as one huge sorted window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obligo.functions.columns import month_number


def _row_struct(df: DataFrame, keys: list[str]) -> tuple[list[str], Column]:
    values = [c for c in df.columns if c not in keys]
    return values, F.struct(*[F.col(c) for c in values])


def _not_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def latest_per_key(df: DataFrame, keys: list[str], order_desc: list[str],
                   tiebreak: str = "src_seq") -> DataFrame:
    """One row per key: the greatest ``order_desc`` tuple (compared left to
    right, nulls lowest); among ties, the lowest ``tiebreak``.

    Rows with a null key are dropped, as a key-grouped history has no place
    for them.  Output columns keep the input order.
    """
    values, row = _row_struct(df, keys)
    rank = F.struct(*[F.col(c) for c in order_desc], (-F.col(tiebreak)).alias("_tiebreak"))
    picked = _not_null_keys(df, keys).groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row." + c).alias(c)
                           for c in df.columns])


def first_per_key(df: DataFrame, keys: list[str], tiebreak: str = "src_seq") -> DataFrame:
    """One row per key: the one with the lowest ``tiebreak`` (first in file order)."""
    values, row = _row_struct(df, keys)
    picked = _not_null_keys(df, keys).groupBy(*keys).agg(F.min_by(row, F.col(tiebreak)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row." + c).alias(c)
                           for c in df.columns])


def latest_as_of(events: DataFrame, keys: list[str], time: str, latest: list[str],
                 collected: list[str] | None = None) -> DataFrame:
    """What was known of each key at each of its times, in one ordered pass over all histories.

    Every row of ``events`` is one fact: a key, the ``time`` from which it is
    known, and its value in one of the other columns, which are null elsewhere.
    The result has one row per key and time: of each ``latest`` column the
    greatest value known by then (structs that start with the date), and of each
    ``collected`` column the distinct values known by then.  Questions are
    facts too: their rows are found again at their own time.  Facts of one key and
    time are merged on the map side, so a key never sorts more rows than it has
    times.  Rows with a null key or time are dropped.
    """
    collected = collected or []
    facts = _not_null_keys(events, [*keys, time]).groupBy(*keys, time).agg(
        *[F.max(c).alias(c) for c in latest], *[F.collect_set(c).alias(c) for c in collected])
    so_far = Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return facts.select(*keys, time, *[F.max(c).over(so_far).alias(c) for c in latest],
                        *[F.array_distinct(F.flatten(F.collect_list(c).over(so_far))).alias(c) for c in collected])


def dates_per_key(df: DataFrame, keys: list[str], date: str,
                  dates_col: str = "fechas", count_col: str = "n_fechas") -> DataFrame:
    """Ascending array of the distinct dates of each key, and its length.

    ``collect_set`` de-duplicates on the map side, so repeated or restated
    rows never travel; the array is bounded by the number of distinct dates.
    """
    out = (_not_null_keys(df, keys).filter(F.col(date).isNotNull())
           .groupBy(*keys).agg(F.array_sort(F.collect_set(date)).alias(dates_col)))
    return out.withColumn(count_col, F.size(dates_col))


def gap_months(dates: Column) -> Column:
    """Month differences between consecutive elements of a sorted ``YYYYMMDD`` array."""
    n = F.size(dates)
    later = F.slice(dates, 2, F.greatest(n - 1, F.lit(0)))
    earlier = F.slice(dates, 1, F.greatest(n - 1, F.lit(0)))
    return F.zip_with(later, earlier, lambda b, a: month_number(b) - month_number(a))


def month_gaps(dates_df: DataFrame, keys: list[str], dates_col: str = "fechas") -> DataFrame:
    """One row per consecutive pair of dates: previous date, date and month gap."""
    n = F.size(dates_col)
    pairs = F.arrays_zip(
        F.slice(dates_col, 1, F.greatest(n - 1, F.lit(0))).alias("fecha_prev"),
        F.slice(dates_col, 2, F.greatest(n - 1, F.lit(0))).alias("fecha"))
    exploded = dates_df.select(*keys, F.explode(pairs).alias("_p"))
    return exploded.select(
        *keys, F.col("_p.fecha_prev").alias("fecha_prev"), F.col("_p.fecha").alias("fecha"),
        (month_number("_p.fecha") - month_number("_p.fecha_prev")).alias("gap_months"))


VARIABLE = "Variable"


def cadence(dates: Column) -> Column:
    """Reporting cadence of a sorted date array.

    Null with fewer than two dates; the common month gap as text when all
    gaps agree (``'0'`` for two dates in one month); otherwise ``'Variable'``.
    """
    gaps = gap_months(dates)
    return (F.when(F.size(dates) < 2, F.lit(None).cast("string"))
            .when(F.array_min(gaps) == F.array_max(gaps), F.get(gaps, 0).cast("string"))
            .otherwise(F.lit(VARIABLE)))


def with_cadence(dates_df: DataFrame, dates_col: str = "fechas",
                 out_col: str = "frecuencia_meses") -> DataFrame:
    return dates_df.withColumn(out_col, cadence(F.col(dates_col)))
