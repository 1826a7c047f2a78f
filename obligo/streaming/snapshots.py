"""Merge demographic loads one at a time into a current-customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.functions.columns import nan_to_null
from obligo.operators.history import first_per_key, latest_per_key
from obligo.plans.prepare import LOAD_DATE, SNAPSHOT_COLUMNS
from obligo.session import output_root
from obligo.sources.tables import NIT
from obligo.streaming.keyed_table import KeyedTable


def newest_load(rows: DataFrame) -> DataFrame:
    """Per customer the row of the newest load (ties to the lowest src_seq), so
    re-applying a load or applying an older one changes nothing."""
    return latest_per_key(rows, [NIT], LOAD_DATE)


def customer_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, [NIT], newest_load)


def load_rows(load: DataFrame) -> DataFrame:
    """One row per customer of a single load: its lowest src_seq; NaN age as null."""
    rows = first_per_key(load.select(*SNAPSHOT_COLUMNS), [NIT])
    return rows.withColumn("edad_cli", nan_to_null("edad_cli")).select(*SNAPSHOT_COLUMNS)


def merge_load(table: KeyedTable, load: DataFrame) -> None:
    table.upsert(load_rows(load), table.next_version())


def merge_loads(spark: SparkSession, loads: DataFrame, target_dir: str | None = None
                ) -> DataFrame:
    """Apply every load of ``loads`` in ascending load date; return the target.

    Only the list of load dates (one entry per ingestion) reaches the driver.
    """
    target = target_dir or f"{output_root(spark)}/tables/current_customers"
    table = customer_table(spark, target)
    dates = sorted(tuple(r) for r in loads.select(*LOAD_DATE).distinct().collect())
    for y, m, d in dates:
        one = loads.filter((F.col("year") == y) & (F.col("month") == m)
                           & (F.col("ingestion_day") == d))
        merge_load(table, one)
    return table.read()
