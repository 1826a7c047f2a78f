"""Table profiling: counts, missing values, summaries, frequencies, duplicates.

Every profile is an aggregation that Spark pre-aggregates on the map side;
reports come back as small DataFrames in long form (one row per table,
column or value) so that several tables can be unioned into one report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """Null, or NaN for a floating column."""
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_floating(df.schema[name].dataType) else c.isNull()


def union_all(parts: list[DataFrame], fill: bool = False) -> DataFrame:
    """All rows of ``parts``; with ``fill``, columns that a part lacks are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill), parts)


def overview(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) and type of every column.

    One pass over the table; the one-row result is unpivoted to long form.
    """
    counts = df.agg(*[F.count_if(is_missing(df, c)).alias(c) for c in df.columns])
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = counts.unpivot([], df.columns, "column_name", "n_null")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("n_null").cast("bigint").alias("n_null"),
                       types[F.col("column_name")].alias("data_type"))


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.name not in exclude and isinstance(
        f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                     T.DoubleType, T.DecimalType))]


def long_values(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """(table_name, column_name, value) for every row and column of ``cols``,
    as double, with NaN turned into null so that every statistic skips it.

    Missing values stay as rows, so a column with no value still forms a group.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.when(~F.isnan("value"), F.col("value")).alias("value"))


def exact_quantiles(long: DataFrame, group: list[str], qs: list[float],
                    value: str = "value", buckets: int | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles per group (value at 0-based
    position (n-1)·q of the sorted present values).

    Rows are counted per distinct value first (pre-aggregated on the map
    side, so a value repeated on many rows costs one row).  The distinct
    values are then range-partitioned on (group, value) into ``buckets``
    contiguous buckets (``spark.sql.shuffle.partitions`` by default) and
    stored in the checkpoint folder with their bucket number.  Bucket row
    counts (at most buckets + groups rows) give each bucket's first rank;
    only the few buckets holding a wanted position, at most two per quantile
    and group, are then sorted, each in its own task.  No task ever sorts
    all values of a column.
    """
    from obligo.session import checkpoint_dir
    spark = long.sparkSession
    group = list(group)
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = (long.filter(F.col(value).isNotNull())
              .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    checkpoint_dir(spark)
    ranged = (counts.repartitionByRange(n_buckets, *group, value)
              .withColumn("_b", F.spark_partition_id())).checkpoint(eager=True)

    sizes = ranged.groupBy(*group, "_b").agg(F.sum("_c").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)))
              .withColumn("_n", F.sum("_size").over(Window.partitionBy(*group))))
    positions = []
    for q in qs:
        pos = (F.col("_n") - 1) * F.lit(q)
        positions += [F.floor(pos), F.ceil(pos)]
    at = F.explode(F.array(*positions))
    wanted = (starts.select(*group, "_b", "_start", "_size", at.alias("_at"))
              .filter((F.col("_start") <= F.col("_at"))
                      & (F.col("_at") < F.col("_start") + F.col("_size")))
              .select(*group, "_b", "_start").distinct())
    totals = sizes.groupBy(*group).agg(F.sum("_size").alias("_n"))

    within = Window.partitionBy(*group, "_b").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (ranged.join(F.broadcast(wanted), group + ["_b"])
              .withColumn("_cum", F.col("_start") + F.sum("_c").over(within))
              .join(F.broadcast(totals), group))
    first_rank, last_rank = F.col("_cum") - F.col("_c"), F.col("_cum") - 1
    aggs = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(q)
        for tag, where in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            aggs.append(F.max(F.when((first_rank <= where) & (where <= last_rank), F.col(value)))
                        .alias(f"_{tag}{i}"))
    aggs.append(F.max("_n").alias("_n"))
    picked = ranked.groupBy(*group).agg(*aggs)
    outs = []
    for i, q in enumerate(qs):
        pos = (F.col("_n") - 1) * F.lit(q)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(f"q{int(round(q * 100))}"))
    return picked.select(*group, *outs)


def numeric_summary(long: DataFrame, group: list[str] = ("table_name", "column_name")) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per group of a
    long table; null values are skipped, and a group without values has
    n = 0 and null statistics."""
    group = list(group)
    moments = long.groupBy(*group).agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    quartiles = exact_quantiles(long, group, [0.25, 0.5, 0.75])
    return moments.join(quartiles, group, "left").select(
        *group, "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_summary(long: DataFrame, group: list[str] = ("table_name", "column_name"),
                   accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with approximate quartiles (rank error about n/accuracy)."""
    group = list(group)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy(*group).agg(
        F.count("value").alias("n"), F.min("value").alias("min"), q.alias("_q"),
        F.max("value").alias("max")).select(
        *group, "n", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"), "max")


def value_counts(df: DataFrame, cols: list[str], label: str = "column_name") -> DataFrame:
    """(column, value, n_rows) for the non-null values of string columns."""
    long = df.select(*cols).unpivot([], cols, label, "value")
    return (long.filter(F.col("value").isNotNull()).groupBy(label, "value")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def entities_per_group(df: DataFrame, group: Column, entity: str,
                       exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct entities per non-null group value (exact or HyperLogLog++)."""
    g = df.select(group.alias("value"), entity).filter(F.col("value").isNotNull())
    if exact:
        return g.groupBy("value").agg(F.count_distinct(entity).alias("n"))
    return g.groupBy("value").agg(F.approx_count_distinct(entity, rsd).cast("double").alias("n"))


def members_per_group(df: DataFrame, group: str, member: Column,
                      array_col: str = "members", count_col: str = "n_members") -> DataFrame:
    """Sorted distinct non-null members of each non-null group, and their number."""
    g = df.select(F.col(group), member.alias("_m")).filter(F.col(group).isNotNull())
    out = g.groupBy(group).agg(F.array_sort(F.collect_set("_m")).alias(array_col))
    return out.withColumn(count_col, F.size(array_col))


def copies_per_row(df: DataFrame, ignore: tuple[str, ...] = ("src_seq",)) -> DataFrame:
    """How many rows share each distinct combination of all columns but ``ignore``.

    Grouping treats two nulls, and two NaN, as equal.
    """
    cols = [c for c in df.columns if c not in ignore]
    return df.groupBy(*cols).count()


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, and the rows beyond the first."""
    per_key = df.groupBy(*keys).count()
    return per_key.agg(F.count_if(F.col("count") > 1).alias("n_keys"),
                       F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count") - 1)),
                                  F.lit(0)).cast("bigint").alias("n_extra_rows"))


def missing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``left`` absent from ``right``."""
    lk = left.select(key).filter(F.col(key).isNotNull()).distinct()
    rk = right.select(key).filter(F.col(key).isNotNull()).distinct()
    return lk.join(rk, key, "left_anti")
