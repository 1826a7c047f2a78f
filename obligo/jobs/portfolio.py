"""Reports on the portfolio and on the inputs of the model over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obligo.functions.columns import (PAYMENT_PRODUCT_ALIASES, canonical_product, month_number, nan_to_null,
                                      payment_class, probability_band)
from obligo.jobs.assemble import stored_inputs
from obligo.operators.clean import fill_missing, require_values
from obligo.operators.history import first_per_key, latest_per_key
from obligo.operators.model import level_counts
from obligo.operators.profile import union_all
from obligo.plans import assemble as A
from obligo.plans import prepare as P
from obligo.sources.sinks import write_report
from obligo.sources.tables import KEY, NIT, read_table

ATTRIBUTES = ["edad_cli", "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of", "nivel_academico",
              "segm", "nicho"]
AMOUNTS = ["valor_cuota_mes", "pago_total", "porc_pago"]
#: Shares below this are raised to it, so that a level missing on one side has a finite weight.
LEAST_SHARE = 0.0001


def payments_with_cadence(spark: SparkSession, root: str) -> DataFrame:
    """Payment rows of monthly obligations with the obligation's cut-off dates and cadence."""
    active = P.active_payments(read_table(spark, root, "payment_months"))
    monthly = P.obligation_cadence(active).where(F.col("frecuencia_meses") == P.MONTHLY)
    rows = active.join(monthly.select(*KEY, "fechas", "frecuencia_meses"), KEY)
    return rows.withColumn("producto", canonical_product("producto", PAYMENT_PRODUCT_ALIASES)).select(
        *active.columns, "fechas", "frecuencia_meses")


def missing_per_column(df: DataFrame, report: str) -> DataFrame:
    """``report, column_name, n_missing`` of every column, null and NaN being missing."""
    def missing(name: str, kind: str):
        gone = F.col(name).isNull()
        return F.count_if(gone | F.isnan(name) if kind in ("double", "float") else gone).alias(name)

    counts = df.agg(*[missing(name, kind) for name, kind in df.dtypes])
    return counts.unpivot([], df.columns, "column_name", "n_missing").select(
        F.lit(report).alias("report"), "column_name", "n_missing")


def missing_value_ranking(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Columns of the labelled and payment tables by missing values, before and after cleaning.

    Each report is also written, the column with most missing values first.
    """
    labelled, payments = (read_table(spark, root, t) for t in ("labelled_months", "payment_months"))
    kept = require_values(labelled, P.LABEL_REQUIRED)
    tables = {"labelled_months": labelled, "payment_months": payments,
              "labelled_clean": fill_missing(kept, P.LABEL_ZERO_FILL), "payments_active": P.active_payments(payments)}
    # A report has one row per column of its table.
    place = Window.partitionBy("report").orderBy(F.desc("n_missing"))
    written = []
    for name, df in tables.items():
        ranked = missing_per_column(df, name).withColumn("position", F.rank().over(place))
        written.append(write_report(ranked.orderBy("position", "column_name"), f"missing_{name}", out_dir))
    return union_all(written)


def payment_roll_rates(spark: SparkSession, root: str) -> DataFrame:
    """Moves of monthly obligations between payment classes from one month to the next."""
    monthly = P.monthly_payments(P.active_payments(read_table(spark, root, "payment_months")))
    rows = first_per_key(monthly.select(*KEY, "fecha_corte", "src_seq", "porc_pago"), [*KEY, "fecha_corte"])
    history = Window.partitionBy(*KEY).orderBy("fecha_corte")
    moves = (rows.withColumn("to_class", payment_class("porc_pago"))
             .withColumn("from_class", F.lag("to_class").over(history)).where("from_class is not null"))
    counts = moves.groupBy(F.expr("fecha_corte div 100").cast("int").alias("mes"), "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("n_obligations"))
    start = Window.partitionBy("mes", "from_class")
    return counts.withColumn("share", F.col("n_obligations") / F.sum("n_obligations").over(start))


def payment_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Payments whose amounts changed after their first load, with first and last values."""
    rows = read_table(spark, root, "payment_months").select(
        *KEY, "fecha_corte", F.struct("load_ts", "src_seq").alias("loaded"),
        F.struct(*[nan_to_null(c).alias(c) for c in AMOUNTS]).alias("amounts"))
    found = rows.groupBy(*KEY, "fecha_corte").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("amounts").alias("least"), F.max("amounts").alias("most"),
        F.min_by("amounts", "loaded").alias("first"), F.max_by("amounts", "loaded").alias("last"))
    ends = ("first", "last")
    return found.where(~F.col("least").eqNullSafe(F.col("most"))).select(
        *KEY, "fecha_corte", "n_rows",
        *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for c in ("valor_cuota_mes", "pago_total") for end in ends],
        *[payment_class(f"{end}.porc_pago").alias(f"{end}_marca_pago") for end in ends])


def upstream_score_reliability(spark: SparkSession, root: str) -> DataFrame:
    """The upstream probability of paying next month, by month and band, against what was paid."""
    scores = first_per_key(read_table(spark, root, "model_probabilities").select(
        *KEY, "fecha_corte", "src_seq", "prob_propension"), [*KEY, "fecha_corte"])
    paid = (P.active_payments(read_table(spark, root, "payment_months"))
            .select(*KEY, "fecha_corte", "src_seq", "pago_total").withColumn("month", month_number("fecha_corte")))
    outcome = latest_per_key(paid, [*KEY, "month"], ["fecha_corte"]).select(
        *KEY, "month", nan_to_null("pago_total").alias("pago_total")).where("pago_total is not null")
    rows = scores.withColumn("month", month_number("fecha_corte") + 1).join(outcome, [*KEY, "month"])
    band = probability_band("prob_propension")
    return (rows.groupBy(F.expr("fecha_corte div 100").cast("int").alias("mes"), band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_scores"), F.count_if(F.col("pago_total") > 0).alias("n_paid"),
                 F.avg(F.when(band.isNotNull(), F.col("prob_propension"))).alias("mean_probability"))
            .select("mes", "band", "n_scores", "n_paid", (F.col("n_paid") / F.col("n_scores")).alias("paid_share"),
                    "mean_probability"))


def customer_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a customer's attributes stayed the same, from the demographic loads."""
    loads = read_table(spark, root, "customer_loads").withColumns({
        "valid_from": F.col("year") * 10000 + F.col("month") * 100 + F.col("ingestion_day"),
        "edad_cli": nan_to_null("edad_cli")})
    rows = first_per_key(loads.select(NIT, "valid_from", "src_seq", *ATTRIBUTES), [NIT, "valid_from"])
    history = Window.partitionBy(NIT).orderBy("valid_from")
    now = F.struct(*ATTRIBUTES)
    changed = (rows.withColumn("new", ~now.eqNullSafe(F.lag(now).over(history))).where("new"))
    return changed.select(NIT, "valid_from", F.lead("valid_from").over(history).alias("valid_to"), *ATTRIBUTES)


def feature_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Population stability index of each feature between training and scoring rows."""
    cleaned = stored_inputs(spark, root)
    frames = {"p": A.training_features(cleaned), "q": A.scoring_features(read_table(spark, root, "scoring_list"), cleaned)}
    counts = union_all([level_counts(df, A.FEATURES).withColumn("side", F.lit(side)) for side, df in frames.items()])
    levels = counts.groupBy("feature", "level").agg(*[
        F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n_rows"))), F.lit(0)).alias(side) for side in frames])
    whole = Window.partitionBy("feature")
    shares = levels.select("feature", *[F.try_divide(side, F.sum(side).over(whole)).alias(side) for side in frames])
    p, q = (F.greatest(side, F.lit(LEAST_SHARE)) for side in frames)
    empty = F.count("p") * F.count("q") == 0
    found = shares.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_levels"), F.when(~empty, F.sum((q - p) * F.ln(q / p))).alias("psi"),
        F.when(~empty, F.sum(F.when(F.col("p") == 0, F.col("q")).otherwise(0.0))).alias("unseen_share"))
    return spark.createDataFrame([(f,) for f in A.FEATURES], "feature string").join(found, "feature", "left").select(
        "feature", F.coalesce("n_levels", F.lit(0)).alias("n_levels"), "psi", "unseen_share")
