"""Declared schemas of the six source tables and a validating reader.

Each table is stored as Parquet under a root folder as ``<root>/<name>.parquet``
(a file or a folder of part files).  Reads check the stored schema against the
declaration, so a missing or mistyped column fails at once instead of
surfacing as nulls deep in a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obligo.sources.extract import convert_csv

KEY = ["nit_enmascarado", "num_oblig_enmascarado"]
NIT = "nit_enmascarado"

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "scoring_list": _schema(
        ("src_seq", _L), ("nit_enmascarado", _L), ("num_oblig_enmascarado", _L),
        ("num_oblig_orig_enmascarado", _L), ("fecha_var_rpta_alt", _I)),
    "labelled_months": _schema(
        ("src_seq", _L), ("nit_enmascarado", _L), ("num_oblig_orig_enmascarado", _L),
        ("num_oblig_enmascarado", _L), ("fecha_var_rpta_alt", _I), ("var_rpta_alt", _I),
        ("producto", _S), ("banca", _S), ("segmento", _S), ("rpc", _L),
        ("cant_alter_posibles", _L), ("vlr_obligacion", _D), ("pago_cuota", _D),
        ("valor_cuota_mes", _D), ("porc_pago_mes", _D), ("cant_acuerdo", _L),
        ("cant_gestiones", _L), ("vlr_vencido", _D), ("saldo_capital", _D),
        ("endeudamiento", _D), ("porc_pago_cuota", _D), ("pago_mes", _D),
        ("cant_gestiones_binario", _I), ("cant_promesas_cumplidas_binario", _I),
        ("cant_acuerdo_binario", _I), ("tipo_var_rpta_alt", _S), ("marca_alt_apli", _S),
        ("marca_alternativa", _S), ("marca_alternativa_orig", _S),
        ("alternativa_aplicada_agr", _S), ("marca_agrupada_rgo", _S),
        ("alter_posible2_2", _S), ("alter_posible3_2", _S)),
    "payment_months": _schema(
        ("src_seq", _L), ("nit_enmascarado", _L), ("num_oblig_enmascarado", _L),
        ("fecha_corte", _I), ("valor_cuota_mes", _D), ("pago_total", _D), ("porc_pago", _D),
        ("ajustes_banco", _S), ("producto", _S), ("fecha_pago_minima", _D),
        ("fecha_pago_maxima", _D), ("marca_pago", _S), ("segmento", _S), ("aplicativo", _S),
        ("load_ts", T.TimestampType())),
    "customer_loads": _schema(
        ("src_seq", _L), ("nit_enmascarado", _L), ("year", _I), ("month", _I),
        ("ingestion_day", _I), ("edad_cli", _D), ("cod_tipo_doc", _S), ("tipo_cli", _S),
        ("ctrl_terc", _S), ("subsegm", _S), ("region_of", _S), ("nivel_academico", _S),
        ("segm", _S), ("nicho", _S)),
    "model_probabilities": _schema(
        ("src_seq", _L), ("nit_enmascarado", _L), ("num_oblig_enmascarado", _L),
        ("fecha_corte", _I), ("lote", _I), ("prob_propension", _D),
        ("prob_alrt_temprana", _D), ("prob_auto_cura", _D)),
    "extract_lines": _schema(
        ("line_id", _L), ("file_name", _S), ("line_no", _L), ("line", _S)),
}

# The five tables the model job reads, in the order it reads them.
SOURCE_TABLES = ["scoring_list", "labelled_months", "payment_months",
                 "customer_loads", "model_probabilities"]


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> None:
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, check it against its declared schema and
    return exactly the declared columns in declared order.

    Only the Parquet footers are read here; projection and filters of the
    caller are pushed into the scan by Catalyst.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    check_schema(df, declared, name)
    return df.select(*[f.name for f in declared.fields])


def read_sources(spark: SparkSession, root: str,
                 names: list[str] | None = None) -> dict[str, DataFrame]:
    return {n: read_table(spark, root, n) for n in (names or SOURCE_TABLES)}


def convert_csv_sources(spark: SparkSession, csv_root: str, root: str) -> None:
    """Turn the five source tables from ``<csv_root>/<name>.csv`` into Parquet tables under ``root``.

    Every job then reads ``root``; the CSV text is parsed and checked once.
    """
    for name in SOURCE_TABLES:
        convert_csv(spark, f"{csv_root.rstrip('/')}/{name}.csv", SCHEMAS[name], table_path(root, name))
