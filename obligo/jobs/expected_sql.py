"""Expected-result SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the source tables registered as
views under their own names.  The test suite runs them in DuckDB and compares
the results with the Spark jobs of the same name.  Shared pieces are
composed from the fragments at the top.
"""

from obligo.sources.tables import SCHEMAS

# -- fragments -------------------------------------------------------------

KEY = "nit_enmascarado, num_oblig_enmascarado"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _present(c: str, double: bool = True) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))" if double else f"{c} IS NOT NULL"


REQUIRED_VALUES = f"""
SELECT src_seq, nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado,
       fecha_var_rpta_alt, var_rpta_alt, producto, banca, segmento, rpc, cant_alter_posibles,
       vlr_obligacion, pago_cuota, valor_cuota_mes, porc_pago_mes, cant_acuerdo, cant_gestiones
FROM labelled_months
WHERE {_present('vlr_obligacion')} AND {_present('pago_cuota')}
  AND {_present('valor_cuota_mes')} AND rpc IS NOT NULL
"""

CLEAN_LABELLED = f"""
SELECT src_seq, nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado,
       fecha_var_rpta_alt, var_rpta_alt,
       CASE WHEN upper(producto) = 'TARJETAS DE CREDITO' THEN 'TARJETA DE CREDITO'
            ELSE upper(producto) END AS producto,
       upper(banca) AS banca, upper(segmento) AS segmento, rpc, cant_alter_posibles,
       vlr_obligacion, pago_cuota, valor_cuota_mes,
       CASE WHEN porc_pago_mes IS NULL OR isnan(porc_pago_mes) THEN 0.0 ELSE porc_pago_mes END
         AS porc_pago_mes,
       coalesce(cant_acuerdo, 0) AS cant_acuerdo, coalesce(cant_gestiones, 0) AS cant_gestiones
FROM ({REQUIRED_VALUES})
"""

ACTIVE_PAYMENTS = """
SELECT * FROM payment_months
WHERE NOT (valor_cuota_mes IS NOT DISTINCT FROM 0 AND pago_total IS NOT DISTINCT FROM 0)
"""

DATES_PER_OBLIGATION = f"""
SELECT {KEY}, list_sort(list(DISTINCT fecha_corte)) AS fechas,
       CAST(count(DISTINCT fecha_corte) AS INTEGER) AS n_fechas
FROM ({ACTIVE_PAYMENTS}) GROUP BY {KEY}
"""


def _month(c: str) -> str:
    return f"(({c} // 10000) * 12 + ({c} // 100) % 100)"


MONTH_GAPS = f"""
SELECT * FROM (
  SELECT {KEY}, lag(fecha_corte) OVER w AS fecha_prev, fecha_corte AS fecha,
         CAST({_month('fecha_corte')} - {_month('lag(fecha_corte) OVER w')} AS INTEGER) AS gap_months
  FROM (SELECT DISTINCT {KEY}, fecha_corte FROM ({ACTIVE_PAYMENTS}))
  WINDOW w AS (PARTITION BY {KEY} ORDER BY fecha_corte)
) WHERE fecha_prev IS NOT NULL
"""

OBLIGATION_CADENCE = f"""
SELECT d.nit_enmascarado, d.num_oblig_enmascarado, d.fechas, d.n_fechas,
       CASE WHEN d.n_fechas < 2 THEN NULL
            WHEN g.lo = g.hi THEN CAST(g.lo AS VARCHAR) ELSE 'Variable' END AS frecuencia_meses
FROM ({DATES_PER_OBLIGATION}) d
LEFT JOIN (SELECT {KEY}, min(gap_months) AS lo, max(gap_months) AS hi
           FROM ({MONTH_GAPS}) GROUP BY {KEY}) g
  USING (nit_enmascarado, num_oblig_enmascarado)
"""

CADENCE_COUNTS = f"""
SELECT frecuencia_meses, count(*) AS n_obligations FROM ({OBLIGATION_CADENCE})
GROUP BY frecuencia_meses
"""

MONTHLY_OBLIGATIONS = f"""
SELECT {KEY} FROM ({OBLIGATION_CADENCE}) WHERE frecuencia_meses = '1'
"""

MONTHLY_PAYMENTS = f"""
SELECT src_seq, nit_enmascarado, num_oblig_enmascarado, fecha_corte, valor_cuota_mes,
       pago_total, porc_pago, ajustes_banco,
       CASE WHEN upper(producto) = 'TARJETA DE CRÉDITO' THEN 'TARJETA DE CREDITO'
            ELSE upper(producto) END AS producto,
       fecha_pago_minima, fecha_pago_maxima, marca_pago, segmento, aplicativo, load_ts
FROM ({ACTIVE_PAYMENTS})
WHERE ({KEY}) IN (SELECT ({KEY}) FROM ({MONTHLY_OBLIGATIONS}))
"""

LATEST_LABEL_PER_OBLIGATION = f"""
SELECT src_seq, nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado, producto,
       fecha_var_rpta_alt, var_rpta_alt, banca, segmento, rpc, cant_alter_posibles
FROM ({CLEAN_LABELLED})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fecha_var_rpta_alt DESC, src_seq) = 1
"""

LATEST_PAYMENT_PER_OBLIGATION = f"""
SELECT {KEY}, src_seq, fecha_corte, {_nan_null('valor_cuota_mes')} AS valor_cuota_mes,
       {_nan_null('pago_total')} AS pago_total, {_nan_null('porc_pago')} AS porc_pago,
       ajustes_banco
FROM ({MONTHLY_PAYMENTS})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fecha_corte DESC, src_seq) = 1
"""

LATEST_CUSTOMER_SNAPSHOT = f"""
SELECT nit_enmascarado, src_seq, year, month, ingestion_day, cod_tipo_doc, tipo_cli, ctrl_terc,
       {_nan_null('edad_cli')} AS edad_cli, nivel_academico, segm, subsegm, nicho, region_of
FROM customer_loads
QUALIFY row_number() OVER (PARTITION BY nit_enmascarado
                           ORDER BY year DESC, month DESC, ingestion_day DESC, src_seq) = 1
"""

LATEST_SCORE_PER_OBLIGATION = f"""
SELECT src_seq, {KEY}, fecha_corte, lote, {_nan_null('prob_propension')} AS prob_propension,
       {_nan_null('prob_alrt_temprana')} AS prob_alrt_temprana,
       {_nan_null('prob_auto_cura')} AS prob_auto_cura
FROM model_probabilities
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fecha_corte DESC, src_seq) = 1
"""

FIRST_SCORE_PER_OBLIGATION = f"""
SELECT src_seq, {KEY}, fecha_corte, lote, prob_propension, prob_alrt_temprana, prob_auto_cura
FROM model_probabilities
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY src_seq) = 1
"""


def _id(nit: str, orig: str, obl: str) -> str:
    return f"(CAST({nit} AS VARCHAR) || '#' || CAST({orig} AS VARCHAR) || '#' || CAST({obl} AS VARCHAR))"


COMPOSITE_ID = f"""
SELECT src_seq, {_id('nit_enmascarado', 'num_oblig_orig_enmascarado', 'num_oblig_enmascarado')} AS ID
FROM scoring_list
"""


def _band(p: str) -> str:
    return (f"CASE WHEN {p} >= 0 AND {p} <= 0.4 THEN 'Baja' WHEN {p} > 0.4 AND {p} <= 0.7 THEN 'Media' "
            f"WHEN {p} > 0.7 AND {p} <= 1 THEN 'Alta' END")


def _payment_class(p: str) -> str:
    return f"CASE WHEN {p} = 100 THEN 'IGUAL' WHEN {p} < 100 THEN 'PAGO_MENOS' ELSE 'PAGO_MAS' END"


def _age_band(a: str) -> str:
    return f"CASE WHEN {a} < 18 THEN 'MENOR' WHEN {a} > 40 THEN 'AULTO_MAYOR' ELSE 'ADULTO_JOVEN' END"


BANDS = f"""
SELECT {KEY}, {_band('prob_propension')} AS prob_pago_siguiente_mes,
       {_band('prob_alrt_temprana')} AS prob_mora_siguiente_mes,
       {_band('prob_auto_cura')} AS prob_ponerse_al_dia
FROM ({LATEST_SCORE_PER_OBLIGATION})
"""
PROBABILITY_BANDS = BANDS

PAYMENT_CLASS = f"""
SELECT {KEY}, {_payment_class('porc_pago')} AS marca_pago FROM ({LATEST_PAYMENT_PER_OBLIGATION})
"""

AGE_BAND = f"""
SELECT nit_enmascarado, {_age_band('edad_cli')} AS rangos_edades FROM ({LATEST_CUSTOMER_SNAPSHOT})
"""

TRAINING_FEATURES = f"""
SELECT p.src_seq AS pay_src_seq,
       {_id('l.nit_enmascarado', 'l.num_oblig_orig_enmascarado', 'l.num_oblig_enmascarado')} AS ID,
       l.var_rpta_alt, l.producto, l.banca, l.segmento, l.rpc, l.cant_alter_posibles,
       p.ajustes_banco, {_payment_class('p.porc_pago')} AS marca_pago,
       c.cod_tipo_doc, c.tipo_cli, c.ctrl_terc, c.subsegm, c.region_of,
       {_age_band('c.edad_cli')} AS rangos_edades,
       b.prob_pago_siguiente_mes, b.prob_mora_siguiente_mes, b.prob_ponerse_al_dia
FROM ({LATEST_LABEL_PER_OBLIGATION}) l
JOIN ({MONTHLY_PAYMENTS}) p USING (nit_enmascarado, num_oblig_enmascarado)
JOIN ({BANDS}) b USING (nit_enmascarado, num_oblig_enmascarado)
LEFT JOIN ({LATEST_CUSTOMER_SNAPSHOT}) c ON c.nit_enmascarado = l.nit_enmascarado
"""

SCORING_FEATURES = f"""
SELECT s.src_seq,
       {_id('s.nit_enmascarado', 's.num_oblig_orig_enmascarado', 's.num_oblig_enmascarado')} AS ID,
       l.producto, l.banca, l.segmento, l.rpc, l.cant_alter_posibles,
       p.ajustes_banco, {_payment_class('p.porc_pago')} AS marca_pago,
       c.cod_tipo_doc, c.tipo_cli, c.ctrl_terc, c.subsegm, c.region_of,
       {_age_band('c.edad_cli')} AS rangos_edades,
       b.prob_pago_siguiente_mes, b.prob_mora_siguiente_mes, b.prob_ponerse_al_dia
FROM scoring_list s
LEFT JOIN ({LATEST_LABEL_PER_OBLIGATION}) l
  ON l.nit_enmascarado = s.nit_enmascarado AND l.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({LATEST_PAYMENT_PER_OBLIGATION}) p
  ON p.nit_enmascarado = s.nit_enmascarado AND p.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({BANDS}) b
  ON b.nit_enmascarado = s.nit_enmascarado AND b.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({LATEST_CUSTOMER_SNAPSHOT}) c ON c.nit_enmascarado = s.nit_enmascarado
"""

TRAINING_ROWS_PER_ID = f"""
SELECT ID, count(*) AS n_rows, max(var_rpta_alt) AS var_rpta_alt FROM ({TRAINING_FEATURES}) GROUP BY ID
"""

_PAYMENT_ROWS_BY_LABEL = f"""
SELECT l.nit_enmascarado, l.num_oblig_enmascarado, l.fecha_var_rpta_alt, l.var_rpta_alt,
       {_payment_class('p.porc_pago')} AS marca_pago
FROM ({LATEST_LABEL_PER_OBLIGATION}) l
JOIN ({MONTHLY_PAYMENTS}) p USING (nit_enmascarado, num_oblig_enmascarado)
JOIN ({LATEST_SCORE_PER_OBLIGATION}) s USING (nit_enmascarado, num_oblig_enmascarado)
"""

TRAINING_ROWS_BY_LABEL_MONTH = f"""
SELECT fecha_var_rpta_alt,
       count(DISTINCT nit_enmascarado::VARCHAR || '#' || num_oblig_enmascarado::VARCHAR)
         AS n_obligations,
       count(*) AS n_rows, count(*) FILTER (WHERE var_rpta_alt = 1) AS n_positive_rows,
       (count(*) FILTER (WHERE var_rpta_alt = 1))::DOUBLE / count(*) AS positive_share
FROM ({_PAYMENT_ROWS_BY_LABEL}) GROUP BY fecha_var_rpta_alt
"""

PAYMENT_BEHAVIOUR_BY_MONTH = f"""
SELECT fecha_var_rpta_alt, marca_pago,
       count(DISTINCT nit_enmascarado::VARCHAR || '#' || num_oblig_enmascarado::VARCHAR)
         AS n_obligations,
       count(*) AS n_rows,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY fecha_var_rpta_alt) AS share_of_rows,
       (count(*) FILTER (WHERE var_rpta_alt = 1))::DOUBLE / count(*) AS positive_share
FROM ({_PAYMENT_ROWS_BY_LABEL}) GROUP BY fecha_var_rpta_alt, marca_pago
"""

SCORING_COVERAGE = f"""
SELECT (l.nit_enmascarado IS NOT NULL) AS has_label, (p.nit_enmascarado IS NOT NULL) AS has_payment,
       (c.nit_enmascarado IS NOT NULL) AS has_customer, (b.nit_enmascarado IS NOT NULL) AS has_score,
       count(*) AS n_rows
FROM scoring_list s
LEFT JOIN ({LATEST_LABEL_PER_OBLIGATION}) l
  ON l.nit_enmascarado = s.nit_enmascarado AND l.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({LATEST_PAYMENT_PER_OBLIGATION}) p
  ON p.nit_enmascarado = s.nit_enmascarado AND p.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({LATEST_SCORE_PER_OBLIGATION}) b
  ON b.nit_enmascarado = s.nit_enmascarado AND b.num_oblig_enmascarado = s.num_oblig_enmascarado
LEFT JOIN ({LATEST_CUSTOMER_SNAPSHOT}) c ON c.nit_enmascarado = s.nit_enmascarado
GROUP BY ALL
"""

CANONICAL_PRODUCTS = """
SELECT 'labelled_months' AS table_name, producto AS producto_raw,
       CASE WHEN upper(producto) = 'TARJETAS DE CREDITO' THEN 'TARJETA DE CREDITO'
            ELSE upper(producto) END AS producto, count(*) AS n_rows
FROM labelled_months WHERE producto IS NOT NULL GROUP BY producto
UNION ALL
SELECT 'payment_months', producto,
       CASE WHEN upper(producto) = 'TARJETA DE CRÉDITO' THEN 'TARJETA DE CREDITO'
            ELSE upper(producto) END, count(*)
FROM payment_months WHERE producto IS NOT NULL GROUP BY producto
"""

# -- exploration reports ----------------------------------------------------

_SOURCES = ["scoring_list", "labelled_months", "payment_months", "customer_loads",
            "model_probabilities"]


def _columns(table: str) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in SCHEMAS[table].fields]


TABLE_OVERVIEW = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
    f"CAST((SELECT count(*) FROM (DESCRIBE {t})) AS INTEGER) AS n_columns FROM {t}"
    for t in _SOURCES)

PAYMENT_PREVIEW = "SELECT * FROM payment_months ORDER BY src_seq LIMIT 5"


def _profile(table_label: str, source: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table_label}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) "
        f"AS n_null, '{t}' AS data_type FROM ({source})"
        for c, t in columns)


_CLEAN_TYPES = dict(_columns("labelled_months"))
COLUMN_PROFILE = "\nUNION ALL\n".join([
    _profile("scoring_list", "SELECT * FROM scoring_list", _columns("scoring_list")),
    _profile("labelled_months", "SELECT * FROM labelled_months", _columns("labelled_months")),
    _profile("payment_months", "SELECT * FROM payment_months", _columns("payment_months")),
    _profile("labelled_clean", CLEAN_LABELLED,
             [(c, _CLEAN_TYPES[c]) for c in [
                 "src_seq", "nit_enmascarado", "num_oblig_orig_enmascarado",
                 "num_oblig_enmascarado", "fecha_var_rpta_alt", "var_rpta_alt", "producto",
                 "banca", "segmento", "rpc", "cant_alter_posibles", "vlr_obligacion",
                 "pago_cuota", "valor_cuota_mes", "porc_pago_mes", "cant_acuerdo",
                 "cant_gestiones"]]),
    _profile("payments_active", ACTIVE_PAYMENTS, _columns("payment_months")),
])


def _summary(table: str) -> str:
    numeric = [c for c, t in _columns(table) if t in ("int", "bigint", "double") and c != "src_seq"]
    parts = []
    for c in numeric:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(v) AS n, avg(v) AS mean, "
            f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
            f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT {v} AS v FROM {table} WHERE {c} IS NOT NULL AND NOT isnan({v}))")
    return "\nUNION ALL\n".join(parts)


NUMERIC_SUMMARY = "\nUNION ALL\n".join(
    _summary(t) for t in ["scoring_list", "labelled_months", "customer_loads",
                          "model_probabilities"])

DISTINCT_CUSTOMERS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(DISTINCT nit_enmascarado) AS n_customers FROM {t}"
    for t in _SOURCES)


def _non_seq(table: str) -> str:
    return ", ".join(c for c, _ in _columns(table) if c != "src_seq")


DUPLICATE_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS n_duplicates "
    f"FROM (SELECT count(*) AS c FROM {t} GROUP BY {_non_seq(t)})"
    for t in _SOURCES)

_NATURAL_KEYS = {
    "scoring_list": KEY,
    "labelled_months": KEY + ", fecha_var_rpta_alt",
    "payment_months": KEY + ", fecha_corte",
    "customer_loads": "nit_enmascarado, year, month, ingestion_day",
    "model_probabilities": KEY + ", fecha_corte",
}
REPEATED_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE c > 1) AS n_keys, "
    f"CAST(coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS BIGINT) AS n_extra_rows "
    f"FROM (SELECT count(*) AS c FROM {t} GROUP BY {k})"
    for t, k in _NATURAL_KEYS.items())

DISTINCT_DATES = """
SELECT 'scoring_list' AS table_name, 'fecha_var_rpta_alt' AS column_name,
       fecha_var_rpta_alt AS value, count(*) AS n_rows FROM scoring_list GROUP BY 3
UNION ALL
SELECT 'labelled_months', 'fecha_var_rpta_alt', fecha_var_rpta_alt, count(*)
FROM labelled_months GROUP BY 3
UNION ALL
SELECT 'payment_months', 'fecha_corte', fecha_corte, count(*) FROM payment_months GROUP BY 3
"""

KEY_COVERAGE = f"""
SELECT 'labelled_not_in_customers' AS "check", count(*) AS n_customers FROM (
  SELECT DISTINCT nit_enmascarado FROM ({REQUIRED_VALUES})
  EXCEPT SELECT nit_enmascarado FROM customer_loads)
UNION ALL
SELECT 'scoring_not_in_customers', count(*) FROM (
  SELECT DISTINCT nit_enmascarado FROM scoring_list
  EXCEPT SELECT nit_enmascarado FROM customer_loads)
UNION ALL
SELECT 'scoring_not_in_labelled', count(*) FROM (
  SELECT DISTINCT nit_enmascarado FROM scoring_list
  EXCEPT SELECT nit_enmascarado FROM ({REQUIRED_VALUES}))
"""

NULL_DATE_AUDIT = f"""
SELECT 'fecha_pago_minima' AS date_column, pago_total, count(*) AS n_rows
FROM ({ACTIVE_PAYMENTS}) WHERE fecha_pago_minima IS NULL GROUP BY pago_total
UNION ALL
SELECT 'fecha_pago_maxima', pago_total, count(*)
FROM ({ACTIVE_PAYMENTS}) WHERE fecha_pago_maxima IS NULL GROUP BY pago_total
"""

PAYMENT_FLAG_AUDIT = f"""
SELECT marca_pago, count(*) AS n_rows FROM ({ACTIVE_PAYMENTS})
WHERE valor_cuota_mes IS NOT NULL AND pago_total IS NOT NULL AND NOT isnan(valor_cuota_mes)
  AND NOT isnan(pago_total) AND valor_cuota_mes = pago_total AND marca_pago IS NOT NULL
GROUP BY marca_pago
"""

SNAPSHOT_AUDIT = f"""
WITH last AS (SELECT * FROM customer_loads WHERE year = 2023 AND month = 12 AND ingestion_day = 31),
     latest AS ({LATEST_CUSTOMER_SNAPSHOT})
SELECT (SELECT count(*) FROM last) AS last_load_rows,
       (SELECT count(DISTINCT nit_enmascarado) FROM last) AS last_load_customers,
       (SELECT count(*) FROM latest) AS latest_customers,
       (SELECT count(*) FROM latest WHERE nit_enmascarado NOT IN
          (SELECT nit_enmascarado FROM last)) AS missing_from_last_load
"""

LABEL_BALANCE = f"""
SELECT fecha_var_rpta_alt, count(*) AS n_rows, count(*) FILTER (WHERE var_rpta_alt = 1) AS n_positive,
       count(*) FILTER (WHERE var_rpta_alt = 1) / count(*) AS positive_share
FROM ({CLEAN_LABELLED}) GROUP BY fecha_var_rpta_alt
"""

PRODUCT_COUNTS = f"""
SELECT 'labelled_months' AS table_name, p AS producto, count(*) AS n_rows FROM (
  SELECT CASE WHEN upper(producto) = 'TARJETAS DE CREDITO' THEN 'TARJETA DE CREDITO'
              ELSE upper(producto) END AS p FROM ({REQUIRED_VALUES}))
WHERE p IS NOT NULL GROUP BY p
UNION ALL
SELECT 'payment_months', p, count(*) FROM (
  SELECT CASE WHEN upper(producto) = 'TARJETA DE CRÉDITO' THEN 'TARJETA DE CREDITO'
              ELSE upper(producto) END AS p FROM ({ACTIVE_PAYMENTS}))
WHERE p IS NOT NULL GROUP BY p
"""

CUSTOMERS_PER_GROUP = f"""
SELECT 'labelled.segmento' AS grouping, upper(segmento) AS value,
       count(DISTINCT nit_enmascarado) AS n_customers
FROM ({REQUIRED_VALUES}) WHERE segmento IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'labelled.banca', upper(banca), count(DISTINCT nit_enmascarado)
FROM ({REQUIRED_VALUES}) WHERE banca IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'payments.segmento', segmento, count(DISTINCT nit_enmascarado)
FROM ({ACTIVE_PAYMENTS}) WHERE segmento IS NOT NULL GROUP BY 2
"""

PAYMENT_VALUE_COUNTS = f"""
SELECT 'segmento' AS column_name, segmento AS value, count(*) AS n_rows
FROM ({ACTIVE_PAYMENTS}) WHERE segmento IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'aplicativo', aplicativo, count(*) FROM ({ACTIVE_PAYMENTS}) WHERE aplicativo IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'ajustes_banco', ajustes_banco, count(*) FROM ({ACTIVE_PAYMENTS})
WHERE ajustes_banco IS NOT NULL GROUP BY 2
"""

PRODUCTS_PER_SEGMENT = f"""
SELECT segmento, list_sort(list(DISTINCT p) FILTER (WHERE p IS NOT NULL)) AS productos,
       CAST(count(DISTINCT p) AS INTEGER) AS n_productos
FROM (SELECT segmento, CASE WHEN upper(producto) = 'TARJETA DE CRÉDITO' THEN 'TARJETA DE CREDITO'
                            ELSE upper(producto) END AS p
      FROM ({ACTIVE_PAYMENTS}) WHERE segmento IS NOT NULL)
GROUP BY segmento
"""

REGION_COUNTS_LATEST = f"""
SELECT region_of, count(*) AS n_customers FROM ({LATEST_CUSTOMER_SNAPSHOT})
WHERE region_of IS NOT NULL GROUP BY region_of
"""

LOAD_DATE_COUNTS = """
SELECT year, month, ingestion_day, count(*) AS n_rows, count(DISTINCT nit_enmascarado) AS n_customers
FROM customer_loads GROUP BY 1, 2, 3
"""

REVIEW_EXTRACT = """
SELECT src_seq, nit_enmascarado, num_oblig_orig_enmascarado, num_oblig_enmascarado,
       fecha_var_rpta_alt, var_rpta_alt, tipo_var_rpta_alt, banca, segmento, producto,
       vlr_obligacion, vlr_vencido, saldo_capital, endeudamiento, cant_alter_posibles,
       cant_gestiones_binario, cant_promesas_cumplidas_binario, cant_acuerdo_binario,
       marca_alt_apli, valor_cuota_mes, pago_cuota, porc_pago_cuota, pago_mes, porc_pago_mes,
       marca_alternativa, marca_alternativa_orig
FROM labelled_months
"""

STAGE_ROW_COUNTS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS stage, count(*) AS n_rows FROM {t}" for t in _SOURCES] + [
        f"SELECT '{name}', count(*) FROM ({sql})" for name, sql in [
            ("labelled_required", REQUIRED_VALUES), ("labelled_latest", LATEST_LABEL_PER_OBLIGATION),
            ("payments_active", ACTIVE_PAYMENTS), ("monthly_obligations", MONTHLY_OBLIGATIONS),
            ("monthly_payments", MONTHLY_PAYMENTS), ("customers_latest", LATEST_CUSTOMER_SNAPSHOT),
            ("scores_latest", LATEST_SCORE_PER_OBLIGATION), ("training_rows", TRAINING_FEATURES)]]
    + [f"SELECT 'training_ids', count(DISTINCT ID) FROM ({TRAINING_FEATURES})",
       f"SELECT 'scoring_rows', count(*) FROM ({SCORING_FEATURES})"])

LOAD_AND_CLEAN_SOURCES = f"""
SELECT 'scoring_list' AS table_name, (SELECT count(*) FROM scoring_list) AS rows_read,
       (SELECT count(*) FROM scoring_list) AS rows_kept
UNION ALL SELECT 'labelled_months', (SELECT count(*) FROM labelled_months),
       (SELECT count(*) FROM ({CLEAN_LABELLED}))
UNION ALL SELECT 'payment_months', (SELECT count(*) FROM payment_months),
       (SELECT count(*) FROM ({MONTHLY_PAYMENTS}))
UNION ALL SELECT 'customer_loads', (SELECT count(*) FROM customer_loads),
       (SELECT count(*) FROM ({LATEST_CUSTOMER_SNAPSHOT}))
UNION ALL SELECT 'model_probabilities', (SELECT count(*) FROM model_probabilities),
       (SELECT count(*) FROM model_probabilities)
"""

_FEATURES = ["producto", "banca", "segmento", "rpc", "cant_alter_posibles", "ajustes_banco",
             "marca_pago", "cod_tipo_doc", "tipo_cli", "ctrl_terc", "subsegm", "region_of",
             "rangos_edades", "prob_pago_siguiente_mes", "prob_mora_siguiente_mes",
             "prob_ponerse_al_dia"]

COLLAPSED_TRAINING_ROWS = f"""
SELECT var_rpta_alt, {', '.join(_FEATURES)}, count(*) AS weight
FROM ({TRAINING_FEATURES}) GROUP BY ALL
"""


def _levels(source: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, CAST({f} AS VARCHAR) AS level, count(*) AS n_rows "
        f"FROM ({source}) GROUP BY 2" for f in _FEATURES)


ONE_HOT_LEVELS = _levels(TRAINING_FEATURES)

UNSEEN_SCORING_LEVELS = f"""
SELECT s.feature, s.level, s.n_rows FROM ({_levels(SCORING_FEATURES)}) s
WHERE NOT EXISTS (SELECT 1 FROM ({ONE_HOT_LEVELS}) t
                  WHERE t.feature = s.feature AND t.level IS NOT DISTINCT FROM s.level)
"""

# Latest active payment row per obligation, with no cadence filter.
LATEST_ACTIVE_PAYMENT = f"""
SELECT {KEY}, src_seq, fecha_corte, {_nan_null('valor_cuota_mes')} AS valor_cuota_mes,
       {_nan_null('pago_total')} AS pago_total, {_nan_null('porc_pago')} AS porc_pago,
       ajustes_banco
FROM ({ACTIVE_PAYMENTS})
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fecha_corte DESC, src_seq) = 1
"""
