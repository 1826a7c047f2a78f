"""Replays of past months against the same jobs run on tables cut at each month."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from obligo.jobs import backtest as B
from obligo.operators.history import latest_as_of
from obligo.operators.model import binary_f1
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.plans import replay as R
from obligo.sources.tables import read_sources
from tests.conftest import data_root

MONTH = R.MONTH


def cut(src, month):
    """The sources as they stood on the first day of a month."""
    day = month * 100 + 1
    loaded = F.col("year") * 10000 + F.col("month") * 100 + F.col("ingestion_day")
    return {"labelled_months": src["labelled_months"].where(F.col(MONTH) < month),
            "payment_months": src["payment_months"].where(F.col("fecha_corte") < day),
            "customer_loads": src["customer_loads"].where(loaded < day),
            "model_probabilities": src["model_probabilities"].where(F.col("fecha_corte") < day)}


def test_latest_as_of_sees_only_earlier_facts(spark):
    rows = [(1, 5, (3, "c"), None, None), (1, 2, (1, "a"), 10, None), (1, 2, (2, "b"), 10, None), (1, 4, None, None, 4),
            (2, 4, None, None, 4), (None, 1, (9, "x"), 1, None), (1, None, (9, "x"), 1, None), (1, 5, None, 11, 5)]
    df = spark.createDataFrame(rows, "k int, t int, fact struct<d: int, v: string>, seen int, asked int")
    got = {(r.k, r.t): (r.fact and r.fact.v, sorted(r.seen)) for r in
           latest_as_of(df, ["k"], "t", ["fact", "asked"], ["seen"]).where("asked = t").collect()}
    assert got == {(1, 4): ("b", [10]), (2, 4): (None, []), (1, 5): ("c", [10, 11])}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_training_frames_equal_those_of_cut_tables(spark, scale):
    src = read_sources(spark, data_root(scale), B.HISTORY)
    months = B.label_months(src["labelled_months"])
    found = R.training_as_of(src, months).checkpoint()
    assert found.count()
    for month in months:
        want = A.training_features(A.prepare_inputs(cut(src, month)))
        got = found.where(F.col(MONTH) == month).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_tables_are_read_once_however_many_months(spark, tiny):
    plan = B.features_as_of_month(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation [" in line]
    # The labelled table gives the questions, the labels and the customers asked for.
    assert len(scans) == 6


def test_backtest_scores_each_month_by_earlier_data(spark, tiny):
    rows = {r[MONTH]: r for r in B.out_of_time_backtest(spark, tiny).collect()}
    features = B.features_as_of_month(spark, tiny).collect()
    assert set(rows) == {r[MONTH] for r in features}
    for month, r in rows.items():
        own = [x for x in features if x[MONTH] == month]
        assert (r.n_scored, r.n_positive) == (len(own), sum(x.var_rpta_alt for x in own))
        if r.c is not None:
            assert r.tp + r.fn == r.n_positive and r.tp + r.fp <= r.n_scored
            assert abs(r.f1 - (2 * r.tp / max(1, 2 * r.tp + r.fp + r.fn))) < 1e-9
    first = rows[min(rows)]
    assert first.n_train == 0 and first.c is None and rows[max(rows)].c is not None


def test_thresholds_and_left_out_features(spark, tiny):
    cuts = {(r[MONTH], r.threshold_pct): r for r in B.decision_threshold(spark, tiny).collect()}
    losses = {(r[MONTH], r.left_out): r for r in B.feature_ablation(spark, tiny).collect()}
    months = sorted({m for m, _ in cuts})
    assert len(cuts) == 19 * len(months) and len(losses) == 17 * len(months)
    assert cuts[months[0], 50].f1 is None and losses[months[0], "(none)"].log_loss is None
    for month in months[1:]:
        own = [cuts[month, t] for t in B.THRESHOLDS]
        assert all(a.tp >= b.tp and a.fp >= b.fp and a.n_scored == b.n_scored for a, b in zip(own, own[1:]))
        assert all(r.tp + r.fn == r.n_positive for r in own)
        assert losses[month, "(none)"].f1 == pytest.approx(cuts[month, 50].f1)

    # A feature that is the same on all training rows tells the model nothing.
    past = B.replay(spark, tiny)
    training, asked = past.of(months[-1])
    blind = [df.withColumn("segmento", F.lit("x")) for df in (training, asked)]
    scored = M.fit(blind[0], 1.0).predict(blind[1])
    right = F.when(F.col(A.LABEL) == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    want = scored.agg(F.sum(-F.ln(right) * F.col(M.WEIGHT)) / F.sum(M.WEIGHT)).first()[0]
    found = losses[months[-1], "segmento"]
    assert found.log_loss == pytest.approx(want, rel=1e-6)
    assert found.f1 == pytest.approx(binary_f1(scored, A.LABEL, weight_col=M.WEIGHT).first().f1)


def test_late_payments_match_runs_on_what_was_loaded(spark, tiny):
    found = {(r[MONTH], r.wait_days): r for r in B.payment_arrival_impact(spark, tiny).collect()}
    src = read_sources(spark, tiny, B.HISTORY)
    months = B.label_months(src["labelled_months"])
    assert len(found) == 31 * len(months)

    def features(sources):
        return {r.src_seq: (r.ajustes_banco, r.marca_pago) for r in R.features_as_of(sources).where(F.col(MONTH) == month).collect()}

    month = months[-1]
    full = features(src)
    for wait in (0, 3, 30):
        start = dt.datetime(month // 100, month % 100, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=wait)
        loaded = src["payment_months"].where(F.unix_micros("load_ts") < int(start.timestamp()) * 1_000_000)
        seen = features({**src, "payment_months": loaded})
        r = found[month, wait]
        assert (r.n_obligations, r.n_changed) == (len(full), sum(seen[k] != full[k] for k in full))
