"""Demographic extract ingestion: typed customer rows and a quarantine of bad lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obligo.session import checkpoint_dir
from obligo.sources.extract import classify_lines, quarantine, typed_rows
from obligo.sources.sinks import write_table
from obligo.sources.tables import read_table


def ingest_demographic_extract(spark: SparkSession, root: str, out_dir: str | None = None
                               ) -> DataFrame:
    """Parse the extract lines; write valid rows to a typed customer table and
    rejected lines to a quarantine table; return the typed rows."""
    checkpoint_dir(spark)
    # Stored once, so that both outputs read the same parsed lines.
    classified = classify_lines(read_table(spark, root, "extract_lines")).checkpoint()
    write_table(quarantine(classified), "extract_quarantine", out_dir)
    return write_table(typed_rows(classified), "demographic_extract", out_dir)


def extract_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the extracts that cannot be parsed, with the reason."""
    return quarantine(classify_lines(read_table(spark, root, "extract_lines")))
