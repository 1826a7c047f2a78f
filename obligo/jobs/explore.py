"""Exploration reports and audits of the source tables.

Each job returns a small report DataFrame; ``exploration_report`` runs them
all and writes each to the report folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.functions.columns import (LABELLED_PRODUCT_ALIASES, PAYMENT_PRODUCT_ALIASES,
                                      canonical_product, upper_text)
from obligo.operators import profile as PR
from obligo.plans import prepare as P
from obligo.sources.sinks import write_report
from obligo.sources.tables import KEY, NIT, SOURCE_TABLES, read_sources, read_table, table_path

# Natural key of each source table: the columns that should identify a row.
NATURAL_KEYS = {
    "scoring_list": KEY,
    "labelled_months": KEY + ["fecha_var_rpta_alt"],
    "payment_months": KEY + ["fecha_corte"],
    "customer_loads": [NIT, "year", "month", "ingestion_day"],
    "model_probabilities": KEY + ["fecha_corte"],
}
# The demographic load the exploration compares with each customer's latest.
LAST_LOAD = (2023, 12, 31)
SUMMARISED_TABLES = ["scoring_list", "labelled_months", "customer_loads", "model_probabilities"]
PAYMENT_AMOUNTS = ["valor_cuota_mes", "pago_total", "porc_pago"]


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows and stored columns of each source table."""
    return PR.union_all([PR.overview(spark.read.parquet(table_path(root, t)), t)
                         for t in SOURCE_TABLES])


def payment_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` payment rows in file order (a per-partition top-n, then a merge)."""
    return read_table(spark, root, "payment_months").orderBy("src_seq").limit(n)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values and type of every column, before and after cleaning."""
    src = read_sources(spark, root, ["scoring_list", "labelled_months", "payment_months"])
    parts = [PR.column_profile(df, name) for name, df in src.items()]
    parts.append(PR.column_profile(P.clean_labelled(src["labelled_months"]), "labelled_clean"))
    parts.append(PR.column_profile(P.active_payments(src["payment_months"]), "payments_active"))
    return PR.union_all(parts)


def _summary_long(spark: SparkSession, root: str) -> DataFrame:
    src = read_sources(spark, root, SUMMARISED_TABLES)
    return PR.union_all([PR.long_values(df, name, PR.numeric_columns(df, ("src_seq",)))
                         for name, df in src.items()])


def numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric column."""
    return PR.numeric_summary(_summary_long(spark, root))


def approx_numeric_summary(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles with exact count, min and max of the payment amounts."""
    pay = read_table(spark, root, "payment_months")
    long = PR.long_values(pay, "payment_months", PAYMENT_AMOUNTS)
    return PR.approx_summary(long, ["column_name"])


def distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct customers per source table."""
    src = read_sources(spark, root)
    return PR.union_all([df.agg(F.count_distinct(NIT).alias("n_customers"))
                         .select(F.lit(name).alias("table_name"), "n_customers")
                         for name, df in src.items()])


def approx_distinct_customers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per source table."""
    src = read_sources(spark, root)
    return PR.union_all([df.agg(F.approx_count_distinct(NIT, rsd).cast("double")
                                .alias("approx_customers"))
                         .select(F.lit(name).alias("table_name"), "approx_customers")
                         for name, df in src.items()])


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal to an earlier row in every column but src_seq, per table."""
    src = read_sources(spark, root)
    return PR.union_all([
        PR.copies_per_row(df).agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
                                  .cast("bigint").alias("n_duplicates"))
        .select(F.lit(name).alias("table_name"), "n_duplicates")
        for name, df in src.items()])


def repeated_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural-key values held by several rows and the rows beyond the first, per table."""
    src = read_sources(spark, root)
    return PR.union_all([PR.repeated_keys(df, NATURAL_KEYS[name])
                         .select(F.lit(name).alias("table_name"), "n_keys", "n_extra_rows")
                         for name, df in src.items()])


def distinct_dates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct target months and cut-off dates with their row counts."""
    src = read_sources(spark, root, ["scoring_list", "labelled_months", "payment_months"])
    parts = [(src["scoring_list"], "scoring_list", "fecha_var_rpta_alt"),
             (src["labelled_months"], "labelled_months", "fecha_var_rpta_alt"),
             (src["payment_months"], "payment_months", "fecha_corte")]
    return PR.union_all([
        df.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"), "value",
                "n_rows")
        for df, name, col in parts])


def key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Customers of the labelled and scoring tables missing from other tables."""
    src = read_sources(spark, root, ["labelled_months", "scoring_list", "customer_loads"])
    labelled = P.required_values(src["labelled_months"])
    checks = [("labelled_not_in_customers", labelled, src["customer_loads"]),
              ("scoring_not_in_customers", src["scoring_list"], src["customer_loads"]),
              ("scoring_not_in_labelled", src["scoring_list"], labelled)]
    return PR.union_all([
        PR.missing_keys(left, right, NIT).agg(F.count(F.lit(1)).alias("n_customers"))
        .select(F.lit(name).alias("check"), "n_customers")
        for name, left, right in checks])


def null_date_audit(spark: SparkSession, root: str) -> DataFrame:
    """Amounts paid on active payment rows lacking a first or last payment date."""
    active = P.active_payments(read_table(spark, root, "payment_months"))
    return PR.union_all([
        active.filter(F.col(c).isNull()).groupBy("pago_total")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(c).alias("date_column"), "pago_total", "n_rows")
        for c in ("fecha_pago_minima", "fecha_pago_maxima")])


def payment_flag_audit(spark: SparkSession, root: str) -> DataFrame:
    """Source payment flags on active rows where the amount paid equals the instalment."""
    active = P.active_payments(read_table(spark, root, "payment_months"))
    equal = (F.col("valor_cuota_mes").isNotNull() & F.col("pago_total").isNotNull()
             & ~F.isnan("valor_cuota_mes") & ~F.isnan("pago_total")
             & (F.col("valor_cuota_mes") == F.col("pago_total")))
    return (active.filter(equal & F.col("marca_pago").isNotNull()).groupBy("marca_pago")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def snapshot_audit(spark: SparkSession, root: str, last_load: tuple[int, int, int] = LAST_LOAD
                   ) -> DataFrame:
    """The last demographic load against every customer's latest load."""
    loads = read_table(spark, root, "customer_loads")
    y, m, d = last_load
    last = loads.filter((F.col("year") == y) & (F.col("month") == m)
                        & (F.col("ingestion_day") == d))
    latest = P.latest_snapshot(loads)
    last_stats = last.agg(F.count(F.lit(1)).alias("last_load_rows"),
                          F.count_distinct(NIT).alias("last_load_customers"))
    latest_stats = latest.agg(F.count(F.lit(1)).alias("latest_customers"))
    missing = (latest.select(NIT).join(last.select(NIT).distinct(), NIT, "left_anti")
               .agg(F.count(F.lit(1)).alias("missing_from_last_load")))
    return last_stats.crossJoin(latest_stats).crossJoin(missing)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positive share per label month of the cleaned labelled table."""
    clean = P.clean_labelled(read_table(spark, root, "labelled_months"))
    return (clean.groupBy("fecha_var_rpta_alt")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("var_rpta_alt") == 1).alias("n_positive"))
            .withColumn("positive_share", F.col("n_positive") / F.col("n_rows")))


def product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Canonical product frequencies in the labelled and active payment tables."""
    src = read_sources(spark, root, ["labelled_months", "payment_months"])
    parts = [("labelled_months", P.required_values(src["labelled_months"]), LABELLED_PRODUCT_ALIASES),
             ("payment_months", P.active_payments(src["payment_months"]), PAYMENT_PRODUCT_ALIASES)]
    return PR.union_all([
        df.select(canonical_product("producto", aliases).alias("producto"))
        .filter(F.col("producto").isNotNull()).groupBy("producto")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "producto", "n_rows")
        for name, df, aliases in parts])


def _customer_groups(spark: SparkSession, root: str, exact: bool) -> DataFrame:
    src = read_sources(spark, root, ["labelled_months", "payment_months"])
    labelled = P.required_values(src["labelled_months"])
    active = P.active_payments(src["payment_months"])
    parts = [("labelled.segmento", labelled, upper_text("segmento")),
             ("labelled.banca", labelled, upper_text("banca")),
             ("payments.segmento", active, F.col("segmento"))]
    return PR.union_all([
        PR.entities_per_group(df, col, NIT, exact=exact)
        .select(F.lit(name).alias("grouping"), "value", "n") for name, df, col in parts])


def customers_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per segment and banking line."""
    return _customer_groups(spark, root, True).withColumnRenamed("n", "n_customers")


def approx_customers_per_group(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per segment and banking line."""
    return _customer_groups(spark, root, False).withColumnRenamed("n", "approx_customers")


def payment_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of segment, source system and bank-adjustment values."""
    active = P.active_payments(read_table(spark, root, "payment_months"))
    return PR.value_counts(active, ["segmento", "aplicativo", "ajustes_banco"])


def products_per_segment(spark: SparkSession, root: str, report_dir: str | None = None
                         ) -> DataFrame:
    """Canonical products of each payment segment, written as a report."""
    active = P.active_payments(read_table(spark, root, "payment_months"))
    report = PR.members_per_group(active, "segmento",
                                  canonical_product("producto", PAYMENT_PRODUCT_ALIASES),
                                  "productos", "n_productos")
    return write_report(report, "products_per_segment", report_dir)


def region_counts_latest(spark: SparkSession, root: str) -> DataFrame:
    """Customers per region in their latest demographic load."""
    latest = P.latest_snapshot(read_table(spark, root, "customer_loads"))
    return (latest.filter(F.col("region_of").isNotNull()).groupBy("region_of")
            .agg(F.count(F.lit(1)).alias("n_customers")))


def load_date_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct customers of each demographic load."""
    loads = read_table(spark, root, "customer_loads")
    return loads.groupBy(*P.LOAD_DATE).agg(F.count(F.lit(1)).alias("n_rows"),
                                           F.count_distinct(NIT).alias("n_customers"))


# Columns of the labelled table exported for manual review, as stored.
REVIEW_COLUMNS = ["src_seq", "nit_enmascarado", "num_oblig_orig_enmascarado",
                  "num_oblig_enmascarado", "fecha_var_rpta_alt", "var_rpta_alt",
                  "tipo_var_rpta_alt", "banca", "segmento", "producto", "vlr_obligacion",
                  "vlr_vencido", "saldo_capital", "endeudamiento", "cant_alter_posibles",
                  "cant_gestiones_binario", "cant_promesas_cumplidas_binario",
                  "cant_acuerdo_binario", "marca_alt_apli", "valor_cuota_mes", "pago_cuota",
                  "porc_pago_cuota", "pago_mes", "porc_pago_mes", "marca_alternativa",
                  "marca_alternativa_orig"]


def review_extract(spark: SparkSession, root: str, report_dir: str | None = None) -> DataFrame:
    """The labelled table's review columns, unchanged, written as a report."""
    extract = read_table(spark, root, "labelled_months").select(*REVIEW_COLUMNS)
    return write_report(extract, "review_extract", report_dir)


# Reports the exploration run writes, in notebook order.
EXPLORATION_REPORTS = [
    table_overview, payment_preview, column_profile, numeric_summary, distinct_customers,
    distinct_dates, duplicate_rows, repeated_keys, label_balance, product_counts,
    customers_per_group, payment_value_counts, null_date_audit, payment_flag_audit,
    region_counts_latest, load_date_counts, snapshot_audit, key_coverage,
]


def exploration_report(spark: SparkSession, root: str, report_dir: str | None = None
                       ) -> DataFrame:
    """Run every profile and audit, write each report and the two exports.

    Returns an index of the written reports: name and row count.
    """
    index = []
    for job in EXPLORATION_REPORTS:
        written = write_report(job(spark, root), job.__name__, report_dir)
        index.append((job.__name__, written.count()))
    for job in (products_per_segment, review_extract):
        index.append((job.__name__, job(spark, root, report_dir).count()))
    return spark.createDataFrame(index, "report string, n_rows bigint")
