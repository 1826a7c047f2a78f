"""Cleaning and per-key reduction of the five source tables.

Each function maps source DataFrames to a cleaned or reduced DataFrame; the
model job and the reports compose them.  Nothing here triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.functions.columns import (LABELLED_PRODUCT_ALIASES, PAYMENT_PRODUCT_ALIASES,
                                      canonical_product, nan_to_null, upper_text)
from obligo.operators.clean import drop_all_zero, fill_missing, require_values
from obligo.operators.history import (dates_per_key, first_per_key, latest_per_key,
                                      month_gaps, with_cadence)
from obligo.sources.tables import KEY, NIT

# Labelled rows without any of these four values are unusable for training.
LABEL_REQUIRED = ["vlr_obligacion", "pago_cuota", "valor_cuota_mes", "rpc"]
# Counts and percentage that mean zero when missing.
LABEL_ZERO_FILL = {"porc_pago_mes": 0.0, "cant_acuerdo": 0, "cant_gestiones": 0}
# Columns of the labelled table that cleaning keeps.
LABEL_COLUMNS = ["src_seq", "nit_enmascarado", "num_oblig_orig_enmascarado",
                 "num_oblig_enmascarado", "fecha_var_rpta_alt", "var_rpta_alt", "producto",
                 "banca", "segmento", "rpc", "cant_alter_posibles", "vlr_obligacion",
                 "pago_cuota", "valor_cuota_mes", "porc_pago_mes", "cant_acuerdo",
                 "cant_gestiones"]
# Label attributes carried by the latest label of an obligation.
LATEST_LABEL_COLUMNS = ["src_seq", "nit_enmascarado", "num_oblig_orig_enmascarado",
                        "num_oblig_enmascarado", "producto", "fecha_var_rpta_alt",
                        "var_rpta_alt", "banca", "segmento", "rpc", "cant_alter_posibles"]
# A payment month is inactive when nothing was due and nothing was paid.
INACTIVE_WHEN_ZERO = ["valor_cuota_mes", "pago_total"]
LATEST_PAYMENT_COLUMNS = ["nit_enmascarado", "num_oblig_enmascarado", "src_seq", "fecha_corte",
                          "valor_cuota_mes", "pago_total", "porc_pago", "ajustes_banco"]
SNAPSHOT_COLUMNS = ["nit_enmascarado", "src_seq", "year", "month", "ingestion_day",
                    "cod_tipo_doc", "tipo_cli", "ctrl_terc", "edad_cli", "nivel_academico",
                    "segm", "subsegm", "nicho", "region_of"]
LOAD_DATE = ["year", "month", "ingestion_day"]
SCORE_COLUMNS = ["src_seq", "nit_enmascarado", "num_oblig_enmascarado", "fecha_corte", "lote",
                 "prob_propension", "prob_alrt_temprana", "prob_auto_cura"]
PROBABILITIES = ["prob_propension", "prob_alrt_temprana", "prob_auto_cura"]
MONTHLY = "1"


def required_values(labelled: DataFrame) -> DataFrame:
    """Labelled rows holding all four required values; columns in ``LABEL_COLUMNS``."""
    return require_values(labelled.select(*LABEL_COLUMNS), LABEL_REQUIRED)


def clean_labelled(labelled: DataFrame) -> DataFrame:
    """Required values, zero-filled counts, upper-cased categories, card alias."""
    df = fill_missing(required_values(labelled), LABEL_ZERO_FILL)
    return df.withColumns({
        "producto": canonical_product("producto", LABELLED_PRODUCT_ALIASES),
        "banca": upper_text("banca"),
        "segmento": upper_text("segmento"),
    })


def active_payments(payments: DataFrame) -> DataFrame:
    """Payment rows except inactive months (instalment and payment both zero)."""
    return drop_all_zero(payments, INACTIVE_WHEN_ZERO)


def obligation_dates(active: DataFrame) -> DataFrame:
    """Sorted distinct cut-off dates per obligation (``fechas``, ``n_fechas``)."""
    return dates_per_key(active.select(*KEY, "fecha_corte"), KEY, "fecha_corte")


def obligation_gaps(active: DataFrame) -> DataFrame:
    return month_gaps(obligation_dates(active), KEY)


def obligation_cadence(active: DataFrame) -> DataFrame:
    """Cadence per obligation: ``frecuencia_meses`` is the month gap as text,
    ``'Variable'``, or null for a single date."""
    return with_cadence(obligation_dates(active))


def monthly_obligations(active: DataFrame) -> DataFrame:
    return (obligation_cadence(active).filter(F.col("frecuencia_meses") == MONTHLY)
            .select(*KEY))


def monthly_payments(active: DataFrame) -> DataFrame:
    """Active payment rows of monthly obligations, with canonical product names.

    A left semi join: the cadence side is unique per key and only filters.
    """
    kept = active.join(monthly_obligations(active), KEY, "left_semi").select(*active.columns)
    return kept.withColumn("producto", canonical_product("producto", PAYMENT_PRODUCT_ALIASES))


def latest_label(clean: DataFrame) -> DataFrame:
    """Most recent cleaned label month per obligation; ties to the lowest src_seq."""
    latest = latest_per_key(clean.select(*LATEST_LABEL_COLUMNS), KEY, ["fecha_var_rpta_alt"])
    return latest.select(*LATEST_LABEL_COLUMNS)


def latest_payment(monthly: DataFrame) -> DataFrame:
    """Most recent monthly payment row per obligation; NaN amounts as null."""
    latest = latest_per_key(monthly.select(*LATEST_PAYMENT_COLUMNS), KEY, ["fecha_corte"])
    return latest.select(*KEY, "src_seq", "fecha_corte",
                         *[nan_to_null(c).alias(c) for c in
                           ("valor_cuota_mes", "pago_total", "porc_pago")],
                         "ajustes_banco")


def latest_snapshot(customers: DataFrame) -> DataFrame:
    """Latest demographic load per customer by (year, month, day); NaN age as null."""
    latest = latest_per_key(customers, [NIT], LOAD_DATE)
    return latest.withColumn("edad_cli", nan_to_null("edad_cli")).select(*SNAPSHOT_COLUMNS)


def latest_score(scores: DataFrame) -> DataFrame:
    """Most recent upstream probabilities per obligation; NaN as null, -1 kept."""
    latest = latest_per_key(scores.select(*SCORE_COLUMNS), KEY, ["fecha_corte"])
    return latest.withColumns({p: nan_to_null(p) for p in PROBABILITIES}).select(*SCORE_COLUMNS)


def first_score(scores: DataFrame) -> DataFrame:
    """First upstream-score row of each obligation in file order, unchanged."""
    return first_per_key(scores.select(*SCORE_COLUMNS), KEY).select(*SCORE_COLUMNS)
