"""Training and scoring frame jobs and their coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obligo.operators.history import cadence
from obligo.operators.joins import lookup_join
from obligo.operators.profile import union_all
from obligo.plans import assemble as A
from obligo.plans import prepare as P
from obligo.session import written
from obligo.sources.tables import KEY, NIT, read_sources, read_table


def _cleaned(spark: SparkSession, root: str, **options) -> A.Cleaned:
    return A.prepare_inputs(read_sources(spark, root, ["labelled_months", "payment_months",
                                                       "customer_loads", "model_probabilities"]), **options)


def stored_inputs(spark: SparkSession, root: str) -> A.Cleaned:
    """The cleaned inputs written to the shared checkpoint folder once, for jobs that assemble both frames."""
    return _cleaned(spark, root, keep=written)


def training_features(spark: SparkSession, root: str) -> DataFrame:
    """Training frame: latest label x every monthly payment row, with the 16 features."""
    return A.training_features(_cleaned(spark, root))


def scoring_features(spark: SparkSession, root: str) -> DataFrame:
    """Scoring frame: one row per obligation to score with its ID and 16 features."""
    return A.scoring_features(read_table(spark, root, "scoring_list"), _cleaned(spark, root))


def training_rows_per_id(spark: SparkSession, root: str) -> DataFrame:
    """Training rows contributed by each obligation ID, with its label."""
    t = training_features(spark, root)
    return t.groupBy(A.ID).agg(F.count(F.lit(1)).alias("n_rows"),
                               F.max(A.LABEL).alias(A.LABEL))


def scoring_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows by which of label, payment, demographics and scores they find."""
    c = _cleaned(spark, root)
    s = read_table(spark, root, "scoring_list").select("src_seq", *KEY)
    flag = lambda df, keys, name: df.select(*keys).withColumn(name, F.lit(True))
    rows = (s.join(flag(c.latest_label, KEY, "has_label"), KEY, "left")
            .join(flag(c.latest_payment, KEY, "has_payment"), KEY, "left")
            .join(flag(c.latest_score, KEY, "has_score"), KEY, "left"))
    rows = lookup_join(rows, flag(c.latest_snapshot, [NIT], "has_customer"), [NIT], hot_from=s)
    flags = [F.coalesce(F.col(n), F.lit(False)).alias(n)
             for n in ("has_label", "has_payment", "has_customer", "has_score")]
    return (rows.select(*flags).groupBy("has_label", "has_payment", "has_customer", "has_score")
            .agg(F.count(F.lit(1)).alias("n_rows")))


def training_exclusions(spark: SparkSession, root: str) -> DataFrame:
    """Why each labelled obligation is left out of training, with its latest label.

    Null for those in training.  Reasons are checked in the order of the model
    job.  All tables are grouped by obligation together, in one shuffle.
    """
    src = read_sources(spark, root, ["labelled_months", "payment_months", "model_probabilities"])
    latest = F.struct("fecha_var_rpta_alt", (-F.col("src_seq")).alias("place"), A.LABEL).alias("latest")
    yes = F.lit(True)
    facts = union_all([
        src["labelled_months"].select(*KEY, latest),
        P.required_values(src["labelled_months"]).select(*KEY, yes.alias("complete")),
        P.active_payments(src["payment_months"]).select(*KEY, yes.alias("paid"), "fecha_corte"),
        src["model_probabilities"].select(*KEY, yes.alias("scored"))], fill=True)
    found = facts.groupBy(*KEY).agg(*[F.max(c).alias(c) for c in ("latest", "complete", "paid", "scored")],
                                    F.array_sort(F.collect_set("fecha_corte")).alias("fechas"))
    reason = (F.when(F.col("complete").isNull(), "label_incomplete").when(F.col("paid").isNull(), "no_payment")
              .when(~cadence(F.col("fechas")).eqNullSafe(P.MONTHLY), "not_monthly").when(F.col("scored").isNull(), "no_score"))
    return found.where("latest is not null").select(*KEY, reason.alias("reason"), f"latest.{A.LABEL}")


def _positive_rows() -> F.Column:
    return F.coalesce(F.sum(F.when(F.col(A.LABEL) == 1, F.col("n_rows"))), F.lit(0))


def training_rows_by_label_month(spark: SparkSession, root: str) -> DataFrame:
    """Training rows per label month of the latest label.

    Each training obligation contributes one row per monthly payment row, so
    a label month's weight in the fit is its payment rows, not its
    obligations; this shows both, with the share of rows labelled 1.
    """
    rows = A.payment_rows_by_label(_cleaned(spark, root))
    per_key = rows.groupBy(*KEY, "fecha_var_rpta_alt", A.LABEL).agg(
        F.sum("n_rows").alias("n_rows"))
    out = per_key.groupBy("fecha_var_rpta_alt").agg(
        F.count(F.lit(1)).alias("n_obligations"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        _positive_rows().cast("bigint").alias("n_positive_rows"))
    return out.withColumn("positive_share", F.col("n_positive_rows") / F.col("n_rows"))


def payment_behaviour_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per label month and payment class (paid in full, less or more) of the
    training payment rows: obligations and rows in the class, the class's
    share of the month's rows, and the share of its rows labelled 1.

    It shows how the payment class, one of the model's features, relates to
    the label month by month.
    """
    rows = A.payment_rows_by_label(_cleaned(spark, root))
    out = rows.groupBy("fecha_var_rpta_alt", "marca_pago").agg(
        F.count(F.lit(1)).alias("n_obligations"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        _positive_rows().cast("bigint").alias("n_positive_rows"))
    month = Window.partitionBy("fecha_var_rpta_alt")
    return out.select(
        "fecha_var_rpta_alt", "marca_pago", "n_obligations", "n_rows",
        (F.col("n_rows") / F.sum("n_rows").over(month)).alias("share_of_rows"),
        (F.col("n_positive_rows") / F.col("n_rows")).alias("positive_share"))
