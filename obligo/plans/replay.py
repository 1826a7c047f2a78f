"""Training and scoring frames as they stood at the start of every past label month.

A row dated before the first day of a month is known from that month on.  All
months are answered together: histories and questions are merged by key and
month, so every table is read a fixed number of times, however many months
there are.  Months are numbers ``YYYYMM``; the month after December may be
written ``YYYY13``, which sorts rightly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obligo.functions.columns import age_band, composite_id, payment_class, probability_band
from obligo.operators.history import cadence, latest_as_of
from obligo.operators.joins import lookup_join
from obligo.operators.profile import union_all
from obligo.plans import assemble as A
from obligo.plans import prepare as P
from obligo.sources.tables import KEY, NIT

MONTH = "fecha_var_rpta_alt"
ATTRIBUTES = ["cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of", "edad_cli"]


def known_from(day: Column) -> Column:
    """First month whose first day comes after ``day`` (YYYYMMDD)."""
    return F.ceil(day / 100).cast("int")


def fact(df: DataFrame, keys: list[str], since: Column, name: str, order: list[str], values: list) -> DataFrame:
    """Rows as facts for ``latest_as_of``: the greatest ``order`` is the latest, then the lowest ``src_seq``."""
    row = F.struct(*order, (-F.col("src_seq")).alias("place"), F.struct(*values).alias("row"))
    return df.select(*keys, since.alias(MONTH), row.alias(name))


def payment_facts(active: DataFrame, since: Column, keys: list[str] = KEY) -> DataFrame:
    """Active payment rows as facts, with their cut-off dates for the cadence."""
    rows = fact(active, keys, since, "payment", ["fecha_corte"], ["ajustes_banco", "porc_pago"])
    return rows.withColumn("fechas", F.col("payment.fecha_corte"))


def is_monthly(dates: str = "fechas") -> Column:
    return F.coalesce(cadence(F.array_sort(dates)) == P.MONTHLY, F.lit(False))


def obligation_facts(src: dict[str, DataFrame]) -> list[DataFrame]:
    """Labels, payments and upstream scores of every obligation, each known from the month after it."""
    return [
        fact(P.clean_labelled(src["labelled_months"]), KEY, F.col(MONTH) + 1, "label", [MONTH],
             ["num_oblig_orig_enmascarado", A.LABEL, *A.LABEL_FEATURES]),
        payment_facts(P.active_payments(src["payment_months"]), known_from(F.col("fecha_corte"))),
        fact(src["model_probabilities"], KEY, known_from(F.col("fecha_corte")), "score", ["fecha_corte"],
             [probability_band(p).alias(band) for p, band in A.BANDED.items()]),
    ]


def customers_as_of(loads: DataFrame, asked: DataFrame) -> DataFrame:
    """Attributes of each customer and month of ``asked``, as the latest load before that month has them."""
    day = F.col("year") * 10000 + F.col("month") * 100 + F.col("ingestion_day")
    known = latest_as_of(union_all([
        fact(loads, [NIT], known_from(day), "load", P.LOAD_DATE, ATTRIBUTES),
        asked.select(NIT, MONTH, F.col(MONTH).alias("asked"))], fill=True), [NIT], MONTH, ["load", "asked"])
    return known.where(F.col("asked") == F.col(MONTH)).select(NIT, MONTH, "load.row.*")


def features_as_of(src: dict[str, DataFrame]) -> DataFrame:
    """Label and features of every obligation in every label month, from what was known before it."""
    labelled = src["labelled_months"]
    question = fact(labelled, KEY, F.col(MONTH), "asked", [MONTH], ["src_seq", "num_oblig_orig_enmascarado", A.LABEL])
    known = latest_as_of(union_all([question, *obligation_facts(src)], fill=True), KEY, MONTH,
                         ["asked", "label", "payment", "score"], ["fechas"])
    rows = known.where(F.col(f"asked.{MONTH}") == F.col(MONTH)).select(
        "asked.row.src_seq", NIT, MONTH, f"asked.row.{A.LABEL}",
        composite_id(NIT, "asked.row.num_oblig_orig_enmascarado", "num_oblig_enmascarado").alias(A.ID),
        *[f"label.row.{c}" for c in A.LABEL_FEATURES],
        *[F.when(is_monthly(), F.col(f"payment.row.{c}")).alias(c) for c in ("ajustes_banco", "porc_pago")],
        *[f"score.row.{c}" for c in A.SCORE_FEATURES])
    rows = lookup_join(rows, customers_as_of(src["customer_loads"], labelled), [NIT, MONTH], "left", hot_from=labelled)
    return rows.select("src_seq", MONTH, A.ID, A.LABEL, *A.scored_features())


def training_as_of(src: dict[str, DataFrame], months: list[int]) -> DataFrame:
    """The training frame of each of ``months``, from what was known before it."""
    later = F.explode(F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m > F.col(MONTH)))
    question = src["labelled_months"].select(*KEY, later.alias("asked")).withColumn(MONTH, F.col("asked"))
    known = latest_as_of(union_all([question, *obligation_facts(src)], fill=True), KEY, MONTH, ["asked", "label", "payment", "score"],
                         ["fechas"])
    trained = known.where((F.col("asked") == F.col(MONTH)) & F.col("label").isNotNull() & F.col("score").isNotNull()
                          & is_monthly()).select(*KEY, MONTH, "label.row.*", "score.row.*")
    payments = P.active_payments(src["payment_months"]).select(
        *KEY, F.col("src_seq").alias("pay_src_seq"), known_from(F.col("fecha_corte")).alias("since"), "ajustes_banco",
        payment_class("porc_pago").alias("marca_pago"))
    rows = payments.join(trained, KEY).where(F.col("since") <= F.col(MONTH))
    asked = src["labelled_months"].select(NIT).distinct().select(NIT, F.explode(F.array(*[F.lit(m) for m in months])).alias(MONTH))
    rows = lookup_join(rows, customers_as_of(src["customer_loads"], asked), [NIT, MONTH], "left", salt_by="pay_src_seq",
                       hot_from=src["labelled_months"])
    return rows.select(
        "pay_src_seq", MONTH, composite_id(NIT, "num_oblig_orig_enmascarado", "num_oblig_enmascarado").alias(A.ID),
        A.LABEL, *A.LABEL_FEATURES, *A.PAYMENT_FEATURES, "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm",
        "region_of", age_band("edad_cli").alias("rangos_edades"), *A.SCORE_FEATURES)
