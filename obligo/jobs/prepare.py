"""Cleaning, cadence and latest-row jobs over the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.functions.columns import (LABELLED_PRODUCT_ALIASES, PAYMENT_PRODUCT_ALIASES,
                                      age_band, canonical_product, composite_id,
                                      payment_class)
from obligo.plans import prepare as P
from obligo.plans.assemble import BANDED, score_bands
from obligo.sources.sinks import write_report
from obligo.sources.tables import KEY, read_table


def required_values(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with obligation value, instalment paid, monthly instalment and contacts."""
    return P.required_values(read_table(spark, root, "labelled_months"))


def clean_labelled(spark: SparkSession, root: str) -> DataFrame:
    """The labelled table cleaned as the model needs it."""
    return P.clean_labelled(read_table(spark, root, "labelled_months"))


def canonical_products(spark: SparkSession, root: str) -> DataFrame:
    """Each stored product spelling of the labelled and payment tables and its canonical name."""
    parts = []
    for table, aliases in (("labelled_months", LABELLED_PRODUCT_ALIASES),
                           ("payment_months", PAYMENT_PRODUCT_ALIASES)):
        counts = (read_table(spark, root, table).filter(F.col("producto").isNotNull())
                  .groupBy(F.col("producto").alias("producto_raw")).count())
        parts.append(counts.select(F.lit(table).alias("table_name"), "producto_raw",
                                   canonical_product("producto_raw", aliases).alias("producto"),
                                   F.col("count").alias("n_rows")))
    return parts[0].unionByName(parts[1])


def active_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows without inactive months."""
    return P.active_payments(read_table(spark, root, "payment_months"))


def dates_per_obligation(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct cut-off dates of each obligation's active history."""
    return P.obligation_dates(P.active_payments(read_table(spark, root, "payment_months")))


def month_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Month gap between consecutive distinct cut-off dates of each obligation."""
    return P.obligation_gaps(P.active_payments(read_table(spark, root, "payment_months")))


def obligation_cadence(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """Cadence of every obligation, written as a report and read back."""
    cad = P.obligation_cadence(P.active_payments(read_table(spark, root, "payment_months")))
    return write_report(cad, "obligation_cadence", report_dir)


def cadence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of obligations per cadence value, null cadence included."""
    cad = P.obligation_cadence(P.active_payments(read_table(spark, root, "payment_months")))
    return cad.groupBy("frecuencia_meses").agg(F.count(F.lit(1)).alias("n_obligations"))


def monthly_obligations(spark: SparkSession, root: str) -> DataFrame:
    """Obligations reported every month."""
    return P.monthly_obligations(P.active_payments(read_table(spark, root, "payment_months")))


def monthly_payments(spark: SparkSession, root: str) -> DataFrame:
    """Active payment rows of monthly obligations with canonical product names."""
    return P.monthly_payments(P.active_payments(read_table(spark, root, "payment_months")))


def latest_label_per_obligation(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_label(P.clean_labelled(read_table(spark, root, "labelled_months")))


def latest_payment_per_obligation(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_payment(P.monthly_payments(P.active_payments(
        read_table(spark, root, "payment_months"))))


def latest_customer_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_snapshot(read_table(spark, root, "customer_loads"))


def latest_score_per_obligation(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_score(read_table(spark, root, "model_probabilities"))


def first_score_per_obligation(spark: SparkSession, root: str) -> DataFrame:
    return P.first_score(read_table(spark, root, "model_probabilities"))


def composite_ids(spark: SparkSession, root: str) -> DataFrame:
    """Submission ID of every obligation to score."""
    s = read_table(spark, root, "scoring_list")
    return s.select("src_seq", composite_id("nit_enmascarado", "num_oblig_orig_enmascarado",
                                            "num_oblig_enmascarado").alias("ID"))


def probability_bands(spark: SparkSession, root: str) -> DataFrame:
    """Bands of each obligation's latest upstream probabilities."""
    return score_bands(P.latest_score(read_table(spark, root, "model_probabilities")))


def payment_classes(spark: SparkSession, root: str) -> DataFrame:
    """Payment class of each obligation's latest monthly payment."""
    latest = latest_payment_per_obligation(spark, root)
    return latest.select(*KEY, payment_class("porc_pago").alias("marca_pago"))


def age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Age band of each customer's latest load."""
    snap = latest_customer_snapshot(spark, root)
    return snap.select("nit_enmascarado", age_band("edad_cli").alias("rangos_edades"))


__all__ = [n for n in dir() if not n.startswith("_")] + ["BANDED"]
