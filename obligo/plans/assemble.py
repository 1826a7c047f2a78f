"""Assembly of the training and scoring frames with their 16 categorical features.

Training: the latest label of each obligation joined to every monthly
payment row (so an obligation contributes one row per payment month), kept
only where upstream scores exist, plus the latest demographics.  Scoring: one
row per obligation to score, with left lookups of the same sources.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obligo.functions.columns import age_band, composite_id, payment_class, probability_band
from obligo.operators.joins import lookup_join
from obligo.plans import prepare as P
from obligo.sources.tables import KEY, NIT

LABEL_FEATURES = ["producto", "banca", "segmento", "rpc", "cant_alter_posibles"]
PAYMENT_FEATURES = ["ajustes_banco", "marca_pago"]
CUSTOMER_FEATURES = ["cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of",
                     "rangos_edades"]
SCORE_FEATURES = ["prob_pago_siguiente_mes", "prob_mora_siguiente_mes", "prob_ponerse_al_dia"]
# The 16 model features, in model order.
FEATURES = LABEL_FEATURES + PAYMENT_FEATURES + CUSTOMER_FEATURES + SCORE_FEATURES
LABEL = "var_rpta_alt"
ID = "ID"
# Upstream probability column -> its band feature.
BANDED = {"prob_propension": "prob_pago_siguiente_mes",
          "prob_alrt_temprana": "prob_mora_siguiente_mes",
          "prob_auto_cura": "prob_ponerse_al_dia"}


@dataclass
class Cleaned:
    """The cleaned and reduced inputs that both frames are assembled from."""
    latest_label: DataFrame
    active_payments: DataFrame
    monthly_payments: DataFrame
    latest_payment: DataFrame
    latest_snapshot: DataFrame
    latest_score: DataFrame


def prepare_inputs(sources: dict[str, DataFrame], keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> Cleaned:
    """Clean and reduce the sources.

    ``keep`` may store each result; the latest payments then come from the stored
    monthly ones, which have only the columns that the frames use.  Active payments are a filter over their source and are not stored.
    """
    active = P.active_payments(sources["payment_months"])
    monthly = keep(P.monthly_payments(active).select(*P.LATEST_PAYMENT_COLUMNS))
    return Cleaned(
        latest_label=keep(P.latest_label(P.clean_labelled(sources["labelled_months"]))),
        active_payments=active,
        monthly_payments=monthly,
        latest_payment=keep(P.latest_payment(monthly)),
        latest_snapshot=keep(P.latest_snapshot(sources["customer_loads"])),
        latest_score=keep(P.latest_score(sources["model_probabilities"])),
    )


def score_bands(latest_score: DataFrame) -> DataFrame:
    return latest_score.select(*KEY, *[probability_band(p).alias(b) for p, b in BANDED.items()])


def customer_features(snapshot: DataFrame) -> DataFrame:
    return snapshot.select(NIT, "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of",
                           "edad_cli")


def training_features(c: Cleaned) -> DataFrame:
    """One row per (latest label, monthly payment row) of an obligation that
    has upstream scores; ``pay_src_seq`` identifies the payment row.

    An obligation has a few payment rows, so only the customer lookup needs
    protection from hot keys.
    """
    label = c.latest_label.select(
        *KEY, F.col("nit_enmascarado").alias("_nit"), "num_oblig_orig_enmascarado", LABEL,
        *LABEL_FEATURES)
    # Both sides are unique per obligation, so this join stays one row per key.
    per_key = label.join(score_bands(c.latest_score), KEY, "inner")
    payments = c.monthly_payments.select(
        *KEY, F.col("src_seq").alias("pay_src_seq"), "ajustes_banco",
        payment_class("porc_pago").alias("marca_pago"))
    customers = customer_features(c.latest_snapshot)
    # Monthly payments are a subset of the active rows, so the cheap filtered
    # scan shows the same large customers.
    rows = lookup_join(payments.join(per_key, KEY), customers, [NIT], "left", salt_by="pay_src_seq",
                       hot_from=c.active_payments)
    return rows.select(
        "pay_src_seq",
        composite_id("_nit", "num_oblig_orig_enmascarado", "num_oblig_enmascarado").alias(ID),
        LABEL, *LABEL_FEATURES, *PAYMENT_FEATURES,
        "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of",
        age_band("edad_cli").alias("rangos_edades"), *SCORE_FEATURES)


def scored_features() -> list[Column | str]:
    """The 16 features of a row that holds what the lookups found."""
    return [*LABEL_FEATURES, "ajustes_banco", payment_class("porc_pago").alias("marca_pago"),
            "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of",
            age_band("edad_cli").alias("rangos_edades"), *SCORE_FEATURES]


def scoring_features(scoring_list: DataFrame, c: Cleaned) -> DataFrame:
    """One row per scoring-list row with its ID and the 16 features.

    Missing lookups leave nulls, except that the payment class falls to
    PAGO_MAS and the age band to ADULTO_JOVEN, as their rules send nulls there.
    """
    base = scoring_list.select(
        "src_seq", *KEY,
        composite_id("nit_enmascarado", "num_oblig_orig_enmascarado",
                     "num_oblig_enmascarado").alias(ID))
    by_key = [c.latest_label.select(*KEY, *LABEL_FEATURES),
              c.latest_payment.select(*KEY, "ajustes_banco", "porc_pago"),
              score_bands(c.latest_score)]
    customers = customer_features(c.latest_snapshot)
    rows = base
    for lookup in by_key:
        rows = rows.join(lookup, KEY, "left")
    rows = lookup_join(rows, customers, [NIT], "left", hot_from=scoring_list)
    return rows.select("src_seq", ID, *scored_features())


def payment_rows_by_label(c: Cleaned) -> DataFrame:
    """Monthly payment rows of each training obligation counted per payment
    class, with the obligation's label month and label.

    The obligations are those of the training frame (a latest label and
    upstream scores).  Payment rows are counted per (obligation, class)
    before the join, so an obligation with many rows reaches it as at most
    three rows and the join is between two small per-key tables.
    """
    per_key = (c.latest_label.select(*KEY, "fecha_var_rpta_alt", LABEL)
               .join(c.latest_score.select(*KEY), KEY, "inner"))
    counted = (c.monthly_payments
               .groupBy(*KEY, payment_class("porc_pago").alias("marca_pago"))
               .agg(F.count(F.lit(1)).alias("n_rows")))
    return counted.join(per_key, KEY, "inner")
