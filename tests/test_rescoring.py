"""Reasons of predictions, and new scores after a demographic extract."""

import math

from pyspark.sql import functions as F

from obligo.jobs import incremental, ingest, model
from obligo.jobs.assemble import scoring_features, stored_inputs, training_features
from obligo.operators.history import latest_per_key
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.plans.prepare import LOAD_DATE, SNAPSHOT_COLUMNS
from obligo.sources.tables import NIT, read_table
from obligo.streaming.snapshots import customer_table


def test_reasons_add_up_to_the_prediction(spark, tiny):
    rows = model.prediction_reasons(spark, tiny).collect()
    fitted = M.fit(M.collapsed_rows(training_features(spark, tiny)), 1.0)
    odds = F.ln(F.col("probability") / (1 - F.col("probability")))
    usual = fitted.predict(training_features(spark, tiny)).agg(F.avg(odds)).first()[0]
    predicted = {r.src_seq: r.probability for r in fitted.predict(scoring_features(spark, tiny)).collect()}
    parts = {}
    for r in rows:
        parts.setdefault(r.src_seq, []).append(r)
    assert set(parts) == set(predicted)
    for key, own in parts.items():
        own.sort(key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, 17)) and {r.feature for r in own} == set(A.FEATURES)
        assert all(a.contribution >= b.contribution for a, b in zip(own, own[1:]))
        p = predicted[key]
        assert abs(sum(r.contribution for r in own) + usual - math.log(p / (1 - p))) < 1e-6


def test_only_changed_obligations_are_scored_again(spark, sf001, tmp_path):
    path = str(tmp_path / "customers")
    saved = str(tmp_path / "model")
    cleaned = stored_inputs(spark, sf001)
    fitted = M.fit(M.collapsed_rows(A.training_features(cleaned)), 1.0)
    incremental.save_model(fitted, spark, saved)
    got = {r.src_seq: r for r in incremental.rescore_after_extract(spark, sf001, path, saved).collect()}
    assert got

    # The same features from all rows, extracts placed after the stored loads.
    loads = read_table(spark, sf001, "customer_loads").select(*SNAPSHOT_COLUMNS)
    extract = ingest.ingest_demographic_extract(spark, sf001, str(tmp_path / "tables"))
    both = loads.unionByName(extract.withColumn("src_seq", F.col("line_id") + 10**12).select(*SNAPSHOT_COLUMNS))
    listed = read_table(spark, sf001, "scoring_list")
    old = {r.src_seq: r for r in fitted.predict(A.scoring_features(listed, cleaned)).collect()}
    cleaned.latest_snapshot = latest_per_key(both, [NIT], LOAD_DATE)
    new = {r.src_seq: r for r in fitted.predict(A.scoring_features(listed, cleaned)).collect()}
    changed = {k for k in old if any(old[k][c] != new[k][c] for c in A.CUSTOMER_FEATURES)}
    assert set(got) == changed
    for k, r in got.items():
        assert all(r[c] == new[k][c] for c in A.CUSTOMER_FEATURES)
        assert abs(r.probability_before - old[k].probability) < 1e-9
        assert abs(r.probability_after - new[k].probability) < 1e-9

    # The extracts are in the table now.
    assert customer_table(spark, path).read().where(F.col("src_seq") > loads.agg(F.max("src_seq")).first()[0]).count()
    assert incremental.rescore_after_extract(spark, sf001, path, saved).count() == 0
