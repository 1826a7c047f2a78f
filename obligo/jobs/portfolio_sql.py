"""Expected-result SQL (DuckDB dialect) of the portfolio reports."""

from obligo.jobs.expected_sql import (ACTIVE_PAYMENTS, KEY, MONTHLY_PAYMENTS, OBLIGATION_CADENCE, REQUIRED_VALUES,
                                      SCORING_FEATURES, TRAINING_FEATURES, _band, _levels, _month, _nan_null)
from obligo.sources.tables import SCHEMAS

PAYMENTS_WITH_CADENCE = f"""
SELECT m.*, c.fechas, c.frecuencia_meses
FROM ({MONTHLY_PAYMENTS}) m JOIN ({OBLIGATION_CADENCE}) c USING (nit_enmascarado, num_oblig_enmascarado)
"""


def _missing(report: str, source: str, table: str, filled: tuple = ()) -> str:
    parts = []
    for f in SCHEMAS[table].fields:
        gone = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if f.dataType.simpleString() == "double" else "")
        count = "count(*) FILTER (false)" if f.name in filled else f"count(*) FILTER ({gone})"
        parts.append(f"SELECT '{report}' AS report, '{f.name}' AS column_name, {count} AS n_missing FROM ({source})")
    return "\nUNION ALL\n".join(parts)


_ALL_MISSING = "\nUNION ALL\n".join([
    _missing("labelled_months", "SELECT * FROM labelled_months", "labelled_months"),
    _missing("payment_months", "SELECT * FROM payment_months", "payment_months"),
    _missing("labelled_clean", f"SELECT * FROM labelled_months WHERE src_seq IN (SELECT src_seq FROM ({REQUIRED_VALUES}))",
             "labelled_months", ("porc_pago_mes", "cant_acuerdo", "cant_gestiones")),
    _missing("payments_active", ACTIVE_PAYMENTS, "payment_months")])
MISSING_VALUE_RANKING = f"""
SELECT *, CAST(rank() OVER (PARTITION BY report ORDER BY n_missing DESC) AS INTEGER) AS position
FROM ({_ALL_MISSING})
"""


def _class(c: str) -> str:
    return (f"CASE WHEN {c} = 100 THEN 'IGUAL' WHEN {c} < 100 AND NOT isnan({c}) THEN 'PAGO_MENOS' "
            f"ELSE 'PAGO_MAS' END")


PAYMENT_ROLL_RATES = f"""
WITH d AS (SELECT {KEY}, fecha_corte, {_class('porc_pago')} AS to_class FROM ({MONTHLY_PAYMENTS})
           QUALIFY row_number() OVER (PARTITION BY {KEY}, fecha_corte ORDER BY src_seq) = 1),
     m AS (SELECT *, lag(to_class) OVER (PARTITION BY {KEY} ORDER BY fecha_corte) AS from_class FROM d),
     n AS (SELECT CAST(fecha_corte // 100 AS INTEGER) AS mes, from_class, to_class, count(*) AS n_obligations
           FROM m WHERE from_class IS NOT NULL GROUP BY ALL)
SELECT *, n_obligations / sum(n_obligations) OVER (PARTITION BY mes, from_class) AS share FROM n
"""

_AMOUNTS = ", ".join(f"{_nan_null(c)} AS {c}" for c in ("valor_cuota_mes", "pago_total", "porc_pago"))
PAYMENT_RESTATEMENTS = f"""
WITH p AS (SELECT {KEY}, fecha_corte, load_ts, src_seq, {_AMOUNTS} FROM payment_months),
     r AS (SELECT *, count(*) OVER w AS n_rows, row_number() OVER (w ORDER BY load_ts, src_seq) AS i FROM p
           WINDOW w AS (PARTITION BY {KEY}, fecha_corte)),
     g AS (SELECT {KEY}, fecha_corte FROM (SELECT DISTINCT {KEY}, fecha_corte, valor_cuota_mes, pago_total, porc_pago FROM p)
           GROUP BY ALL HAVING count(*) > 1)
SELECT {KEY}, fecha_corte, a.n_rows, a.valor_cuota_mes AS first_valor_cuota_mes, b.valor_cuota_mes AS last_valor_cuota_mes,
       a.pago_total AS first_pago_total, b.pago_total AS last_pago_total,
       {_class('a.porc_pago')} AS first_marca_pago, {_class('b.porc_pago')} AS last_marca_pago
FROM g JOIN r a USING ({KEY}, fecha_corte) JOIN r b USING ({KEY}, fecha_corte) WHERE a.i = 1 AND b.i = b.n_rows
"""

UPSTREAM_SCORE_RELIABILITY = f"""
WITH s AS (SELECT {KEY}, fecha_corte, {_nan_null('prob_propension')} AS p, {_month('fecha_corte')} + 1 AS month
           FROM model_probabilities
           QUALIFY row_number() OVER (PARTITION BY {KEY}, fecha_corte ORDER BY src_seq) = 1),
     o AS (SELECT {KEY}, {_month('fecha_corte')} AS month, pago_total FROM ({ACTIVE_PAYMENTS})
           QUALIFY row_number() OVER (PARTITION BY {KEY}, {_month('fecha_corte')} ORDER BY fecha_corte DESC, src_seq) = 1),
     j AS (SELECT CAST(fecha_corte // 100 AS INTEGER) AS mes, {_band('p')} AS band, p, pago_total
           FROM s JOIN o USING ({KEY}, month) WHERE pago_total IS NOT NULL AND NOT isnan(pago_total))
SELECT mes, band, count(*) AS n_scores, count(*) FILTER (pago_total > 0) AS n_paid,
       count(*) FILTER (pago_total > 0) / count(*) AS paid_share, avg(p) FILTER (band IS NOT NULL) AS mean_probability
FROM j GROUP BY mes, band
"""

_ATTRIBUTES = "edad_cli, cod_tipo_doc, tipo_cli, ctrl_terc, subsegm, region_of, nivel_academico, segm, nicho"
CUSTOMER_ATTRIBUTE_HISTORY = f"""
WITH l AS (SELECT nit_enmascarado, year * 10000 + month * 100 + ingestion_day AS valid_from,
                  {_ATTRIBUTES.replace('edad_cli', _nan_null('edad_cli') + ' AS edad_cli')}
           FROM customer_loads WHERE nit_enmascarado IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY nit_enmascarado, year, month, ingestion_day ORDER BY src_seq) = 1),
     c AS (SELECT *, row_number() OVER w = 1 OR row({_ATTRIBUTES}) IS DISTINCT FROM lag(row({_ATTRIBUTES})) OVER w AS new
           FROM l WINDOW w AS (PARTITION BY nit_enmascarado ORDER BY valid_from))
SELECT nit_enmascarado, valid_from, lead(valid_from) OVER (PARTITION BY nit_enmascarado ORDER BY valid_from) AS valid_to,
       {_ATTRIBUTES} FROM c WHERE new
"""

FEATURE_DRIFT_REPORT = f"""
WITH p AS (SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY feature) AS s FROM ({_levels(TRAINING_FEATURES)})),
     q AS (SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY feature) AS s FROM ({_levels(SCORING_FEATURES)})),
     b AS (SELECT coalesce(p.feature, q.feature) AS feature, coalesce(p.s, 0) AS p, coalesce(q.s, 0) AS q
           FROM p FULL JOIN q ON p.feature = q.feature AND p.level IS NOT DISTINCT FROM q.level)
SELECT feature, count(*) AS n_levels,
       sum((greatest(q, 0.0001) - greatest(p, 0.0001)) * ln(greatest(q, 0.0001) / greatest(p, 0.0001))) AS psi,
       sum(CASE WHEN p = 0 THEN q ELSE 0 END) AS unseen_share
FROM b GROUP BY feature
"""


def _as_of(month: int) -> str:
    """Scoring features of the obligations labelled in a month, over tables cut at its first day."""
    day = month * 100 + 1
    return f"""
SELECT f.src_seq, s.fecha_var_rpta_alt, f.ID, s.var_rpta_alt, f.* EXCLUDE (src_seq, ID) FROM (
  WITH scoring_list AS (SELECT * FROM main.labelled_months WHERE fecha_var_rpta_alt = {month}
         QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY src_seq) = 1),
       labelled_months AS (SELECT * FROM main.labelled_months WHERE fecha_var_rpta_alt < {month}),
       payment_months AS (SELECT * FROM main.payment_months WHERE fecha_corte < {day}),
       model_probabilities AS (SELECT * FROM main.model_probabilities WHERE fecha_corte < {day}),
       customer_loads AS (SELECT * FROM main.customer_loads WHERE year * 10000 + month * 100 + ingestion_day < {day})
  {SCORING_FEATURES}) f JOIN main.labelled_months s USING (src_seq)"""


# The label months of the second half of 2023.
FEATURES_AS_OF_MONTH = "\nUNION ALL\n".join(_as_of(month) for month in range(202307, 202313))


def _has(rows: str, name: str) -> str:
    return f"LEFT JOIN (SELECT DISTINCT {KEY}, true AS {name} FROM ({rows})) USING ({KEY})"


TRAINING_EXCLUSIONS = f"""
SELECT {KEY}, CASE WHEN complete IS NULL THEN 'label_incomplete' WHEN paid IS NULL THEN 'no_payment'
                   WHEN monthly IS NULL THEN 'not_monthly' WHEN scored IS NULL THEN 'no_score' END AS reason, var_rpta_alt
FROM (SELECT * FROM labelled_months
      QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY fecha_var_rpta_alt DESC, src_seq) = 1)
{_has(f"SELECT {KEY} FROM labelled_months WHERE src_seq IN (SELECT src_seq FROM ({REQUIRED_VALUES}))", "complete")}
{_has(ACTIVE_PAYMENTS, "paid")} {_has(MONTHLY_PAYMENTS, "monthly")} {_has("FROM model_probabilities", "scored")}
"""
