"""Row filters and value fixes used when cleaning source tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_double(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor (for floating columns) NaN."""
    c = F.col(name)
    return (c.isNotNull() & ~F.isnan(c)) if _is_double(df, name) else c.isNotNull()


def require_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep rows in which every listed column is present (zero counts as present)."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & present(df, name)
    return df.filter(cond)


def fill_missing(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace null (and NaN in floating columns) by a constant, per column."""
    return df.withColumns({
        name: F.when(present(df, name), F.col(name)).otherwise(F.lit(v).cast(df.schema[name].dataType))
        for name, v in values.items()})


def drop_all_zero(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows where every listed column equals 0.

    Null-safe equality keeps a row whose value is null or NaN, as a plain
    comparison with a missing value is not true.
    """
    all_zero = F.lit(True)
    for name in cols:
        all_zero = all_zero & F.col(name).eqNullSafe(F.lit(0))
    return df.filter(~all_zero)
