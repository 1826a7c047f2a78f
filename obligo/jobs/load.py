"""Load-and-clean job: read the sources with declared schemas, write cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.jobs.assemble import stored_inputs
from obligo.operators.profile import union_all
from obligo.plans import assemble as A
from obligo.plans import prepare as P
from obligo.sources.sinks import write_table
from obligo.sources.tables import SOURCE_TABLES, read_sources


def cleaned_sources(src: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The cleaned form of each source table, as the model job uses it."""
    return {
        "scoring_list": src["scoring_list"],
        "labelled_months": P.clean_labelled(src["labelled_months"]),
        "payment_months": P.monthly_payments(P.active_payments(src["payment_months"])),
        "customer_loads": P.latest_snapshot(src["customer_loads"]),
        "model_probabilities": src["model_probabilities"],
    }


def _count(df: DataFrame, label: str, column: str = "n_rows") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(label).alias("stage"), column)


def load_and_clean_sources(spark: SparkSession, root: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Write the five cleaned tables (replacing earlier output) and report
    rows read and rows kept per table."""
    src = read_sources(spark, root)
    written = {name: write_table(df, name, out_dir) for name, df in cleaned_sources(src).items()}
    return union_all([
        src[name].agg(F.count(F.lit(1)).alias("rows_read"))
        .crossJoin(written[name].agg(F.count(F.lit(1)).alias("rows_kept")))
        .select(F.lit(name).alias("table_name"), "rows_read", "rows_kept")
        for name in SOURCE_TABLES])


def stage_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts after each stage of load, clean and assemble."""
    src = read_sources(spark, root)
    required = P.required_values(src["labelled_months"])
    active = P.active_payments(src["payment_months"])
    cleaned = stored_inputs(spark, root)
    training = A.training_features(cleaned).select(A.ID).checkpoint()
    scoring = A.scoring_features(src["scoring_list"], cleaned)
    stages = [_count(src[t], t) for t in SOURCE_TABLES] + [
        _count(required, "labelled_required"),
        _count(cleaned.latest_label, "labelled_latest"),
        _count(active, "payments_active"),
        _count(P.monthly_obligations(active), "monthly_obligations"),
        _count(cleaned.monthly_payments, "monthly_payments"),
        _count(cleaned.latest_snapshot, "customers_latest"),
        _count(cleaned.latest_score, "scores_latest"),
        _count(training, "training_rows"),
        training.agg(F.count_distinct(A.ID).alias("n_rows"))
        .select(F.lit("training_ids").alias("stage"), "n_rows"),
        _count(scoring, "scoring_rows"),
    ]
    return union_all(stages)


def csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None,
                  table: str = "labelled_months") -> DataFrame:
    """Write a source table as CSV with a header and read it back with its
    declared schema, as the model job reads its CSV sources.

    Missing values are written as empty fields and read back as null, so
    the result equals the table with NaN shown as null.
    """
    from obligo.session import output_root
    from obligo.sources.extract import read_csv
    from obligo.sources.tables import SCHEMAS, read_table
    path = (out_dir.rstrip("/") if out_dir else output_root(spark) + "/csv") + f"/{table}"
    src = read_table(spark, root, table)
    (src.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return read_csv(spark, path, SCHEMAS[table])
