"""Reports on any range of loads, answered from summaries stored per load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.jobs.portfolio import AMOUNTS
from obligo.operators.profile import union_all
from obligo.operators.summaries import KEYS_LOG2, RANKS, add_summaries, key_set, load_ranges
from obligo.session import output_root
from obligo.sources.tables import read_table

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def summary_path(spark: SparkSession) -> str:
    return f"{output_root(spark)}/load-summaries/{uuid.uuid4().hex}"


def summarise_customer_loads(loads: DataFrame, path: str) -> None:
    """Store the customers of each new demographic load as a sketch."""
    day = F.col("year") * 10000 + F.col("month") * 100 + F.col("ingestion_day")
    add_summaries(loads.select(day.alias("load"), "nit_enmascarado"), "load", path,
                  key_set("nit_enmascarado").alias("customers"))


def customers_by_load_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Approximate customers of every range of demographic loads, and scoring customers it lacks.

    With the ``path`` of an earlier run only loads that came since are read.
    """
    path = path or summary_path(spark)
    summarise_customer_loads(read_table(spark, root, "customer_loads"), path)
    asked = read_table(spark, root, "scoring_list").agg(key_set("nit_enmascarado")).first()[0]
    ranges, so_far = load_ranges(spark.read.parquet(path), "load", "from_load")
    merged = ranges.select("from_load", F.col("load").alias("to_load"),
                           F.theta_union_agg("customers", KEYS_LOG2).over(so_far).alias("found"))
    return merged.select("from_load", "to_load",
                         F.theta_sketch_estimate("found").cast("double").alias("approx_customers"),
                         F.theta_sketch_estimate(F.theta_difference(F.lit(asked), "found")).cast("double").alias("approx_missing"))


def summarise_payment_months(payments: DataFrame, path: str) -> None:
    """Store number, range and distribution of the amounts of each new load month (UTC)."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("load_ts") / 86400).cast("int"))
    rows = payments.select((F.year(day) * 100 + F.month(day)).alias("month"),
                           *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in AMOUNTS])
    add_summaries(rows, "month", path, *[
        F.struct(F.count(c).alias("n"), F.min(c).alias("min"), F.max(c).alias("max"),
                 F.kll_sketch_agg_double(c, RANKS).alias("ranks")).alias(c) for c in AMOUNTS])


def payment_quartiles_by_load_range(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Approximate quartiles of the payment amounts for every range of load months.

    With the ``path`` of an earlier run only months that came since are read.
    """
    path = path or summary_path(spark)
    summarise_payment_months(read_table(spark, root, "payment_months"), path)
    ranges, so_far = load_ranges(spark.read.parquet(path), "month", "from_month")

    def report(column: str) -> DataFrame:
        merged = ranges.select(
            "from_month", F.col("month").alias("to_month"), F.lit(column).alias("column_name"),
            F.sum(f"{column}.n").over(so_far).alias("n"), F.min(f"{column}.min").over(so_far).alias("min"),
            F.max(f"{column}.max").over(so_far).alias("max"),
            F.kll_merge_agg_double(F.when(F.col(f"{column}.n") > 0, F.col(f"{column}.ranks")), RANKS).over(so_far).alias("ranks"))
        return merged.select("from_month", "to_month", "column_name", "n", "min", *[
            F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(q))).alias(name)
            for name, q in QUARTILES.items()], "max")

    return union_all([report(column) for column in AMOUNTS])
