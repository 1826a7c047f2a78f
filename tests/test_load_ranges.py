"""Ranges of loads answered from stored summaries, against the rows."""

import math

import numpy as np
import pytest

from obligo.jobs import load_ranges as R
from obligo.sources.tables import read_table
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_customers_of_every_range(spark, tmp_path, scale):
    root = data_root(scale)
    found = {(r.from_load, r.to_load): r for r in R.customers_by_load_range(spark, root, str(tmp_path / "s")).collect()}
    loads = {}
    for r in read_table(spark, root, "customer_loads").collect():
        loads.setdefault(r.year * 10000 + r.month * 100 + r.ingestion_day, set()).add(r.nit_enmascarado)
    asked = {r.nit_enmascarado for r in read_table(spark, root, "scoring_list").collect()}
    assert set(found) == {(a, b) for a in loads for b in loads if a <= b}
    for (start, end), r in found.items():
        own = set().union(*(ids for day, ids in loads.items() if start <= day <= end))
        assert abs(r.approx_customers - len(own)) <= 0.05 * len(own)
        assert abs(r.approx_missing - len(asked - own)) <= 0.05 * len(asked | own)


def test_a_new_load_reads_only_its_own_rows(spark, tmp_path):
    rows = [(i % 50 + load, 2023, load, 28) for load in (1, 2, 3) for i in range(100)]
    loads = spark.createDataFrame(rows, "nit_enmascarado long, year int, month int, ingestion_day int")
    path = str(tmp_path / "s")
    R.summarise_customer_loads(loads.where("month < 3"), path)
    before = {r.load: r.customers for r in spark.read.parquet(path).collect()}
    # Earlier loads come again with other customers; their summaries stay.
    R.summarise_customer_loads(loads.withColumn("nit_enmascarado", loads.nit_enmascarado * 1000), path)
    after = {r.load: r.customers for r in spark.read.parquet(path).collect()}
    assert set(after) == {20230128, 20230228, 20230328} and all(after[k] == v for k, v in before.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quartiles_of_every_range(spark, tmp_path, scale):
    root = data_root(scale)
    found = R.payment_quartiles_by_load_range(spark, root, str(tmp_path / "s")).collect()
    rows = read_table(spark, root, "payment_months").selectExpr(
        "year(load_ts) * 100 + month(load_ts) month", *R.AMOUNTS).toPandas()
    months = sorted(set(rows.month))
    assert {(r.from_month, r.to_month, r.column_name) for r in found} == {
        (a, b, c) for a in months for b in months if a <= b for c in R.AMOUNTS} and len(found) == len(
        months) * (len(months) + 1) // 2 * 3
    for r in found:
        values = np.sort(rows[(rows.month >= r.from_month) & (rows.month <= r.to_month)][r.column_name].dropna())
        assert r.n == len(values)
        if not len(values):
            assert (r.min, r.q25, r.q50, r.q75, r.max) == (None,) * 5
            continue
        assert (r.min, r.max) == (values[0], values[-1])
        for name, q in R.QUARTILES.items():
            first, last = np.searchsorted(values, r[name], "left") + 1, np.searchsorted(values, r[name], "right")
            near = max(1, 0.01 * len(values))
            assert last >= first and first - near <= math.ceil(q * len(values)) <= last + near


def test_a_column_without_values(spark, tmp_path):
    df = spark.createDataFrame([("2023-05-01 00:00:00", None, float("nan"), 1.0), ("2023-06-01 00:00:00", 2.0, None, 3.0)],
                               "t string, valor_cuota_mes double, pago_total double, porc_pago double")
    df.selectExpr("1L nit_enmascarado", "1L num_oblig_enmascarado", "1L src_seq", "20230430 fecha_corte",
                  "cast(null as string) ajustes_banco", "cast(null as string) producto",
                  "cast(null as double) fecha_pago_minima", "cast(null as double) fecha_pago_maxima",
                  "cast(null as string) marca_pago", "cast(null as string) segmento", "cast(null as string) aplicativo",
                  "cast(t as timestamp) load_ts", *R.AMOUNTS).write.parquet(str(tmp_path / "payment_months.parquet"))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in R.payment_quartiles_by_load_range(spark, str(tmp_path)).collect()}
    assert found[202305, 202306, "valor_cuota_mes"] == (1, 2.0, 2.0, 2.0, 2.0, 2.0)
    assert found[202305, 202306, "pago_total"] == (0, None, None, None, None, None)
    assert found[202305, 202306, "porc_pago"][0::5] == (2, 3.0)
