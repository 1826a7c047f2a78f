"""Model checks: vocabulary against SQL, the fit against a NumPy Newton solve,
encoder edge cases, exact splits and stratified folds, F1 arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from obligo.jobs import model as J
from obligo.jobs import expected_sql as R
from obligo.operators.model import (MISSING_LEVEL, Fit, NotConverged, OneHotLogistic, binary_f1, encode,
                                    held_out_accuracy, level_lists, newton_fits)
from obligo.operators import model as model_operator
from obligo.operators import sampling
from obligo.operators.sampling import exact_split, stratified_folds
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.sources.tables import read_sources
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (J.collapsed_training_rows, R.COLLAPSED_TRAINING_ROWS),
    (J.one_hot_levels, R.ONE_HOT_LEVELS),
    (J.unseen_scoring_levels, R.UNSEEN_SCORING_LEVELS),
], ids=["collapsed_training_rows", "one_hot_levels", "unseen_scoring_levels"])
def test_vocabulary_matches_expected_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def _newton(X, y, w, c, iters=50):
    """Minimise c * sum(w * logloss) + 0.5 * ||beta||^2 (intercept unpenalised)."""
    Xb = np.hstack([X, np.ones((X.shape[0], 1))])
    beta = np.zeros(Xb.shape[1])
    pen = np.ones(Xb.shape[1])
    pen[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ beta))
        grad = c * Xb.T @ (w * (p - y)) + pen * beta
        hess = c * (Xb.T * (w * p * (1 - p))) @ Xb + np.diag(pen) + 1e-12 * np.eye(len(beta))
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def _level(f, v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return str(int(v)) if f in ("rpc", "cant_alter_posibles") else v


def _design(frame, order):
    """One-hot matrix of a pandas frame over the (feature, level) columns ``order``;
    a level outside ``order`` encodes as zeros."""
    col = {k: i for i, k in enumerate(order)}
    X = np.zeros((len(frame), len(order)))
    for i, row in enumerate(frame.itertuples(index=False)):
        for f in M.FEATURES:
            j = col.get((f, _level(f, getattr(row, f))))
            if j is not None:
                X[i, j] = 1.0
    return X


def _exact_fit(spark, root):
    coefs = J.fit_logistic_fixed_c(spark, root).collect()
    weighted = J.collapsed_training_rows(spark, root).toPandas()
    order = [(r.feature, r.level) for r in coefs if r.feature != "(intercept)"]
    X = _design(weighted, order)
    beta = _newton(X, weighted["var_rpta_alt"].to_numpy(float), weighted["weight"].to_numpy(float), 1.0)
    return coefs, order, beta


@pytest.mark.parametrize("scale", ["tiny", "sf001"])
def test_fixed_strength_fit_matches_newton_solve(spark, request, scale):
    coefs, _, beta = _exact_fit(spark, request.getfixturevalue(scale))
    got = np.array([r.coefficient for r in coefs if r.feature != "(intercept)"])
    intercept = [r.coefficient for r in coefs if r.feature == "(intercept)"][0]
    assert np.allclose(got, beta[:-1], atol=1e-4, rtol=1e-3)
    assert abs(intercept - beta[-1]) < 1e-4 + 1e-3 * abs(beta[-1])


def test_fixed_strength_probabilities_match_newton_solve(spark, tiny):
    from obligo.jobs.assemble import scoring_features
    _, order, beta = _exact_fit(spark, tiny)
    pred = J.predict_fixed_c(spark, tiny).select("src_seq", "probability", "prediction")
    rows = scoring_features(spark, tiny).join(pred, "src_seq").toPandas()
    exact = 1 / (1 + np.exp(-(_design(rows, order) @ beta[:-1] + beta[-1])))
    assert np.abs(rows["probability"].to_numpy() - exact).max() < 1e-4
    clear = np.abs(exact - 0.5) > 1e-4
    assert (rows["prediction"].to_numpy()[clear] == (exact[clear] > 0.5)).all()


def test_null_is_a_level_and_unseen_counts_as_zero(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "f string")
    levels = level_lists(rows, ["f"])
    assert levels == [[MISSING_LEVEL, "a", "b"]]
    asked = spark.createDataFrame([(1, "a"), (2, None), (3, "z")], "i int, f string")
    slots = {r.i: r.slots for r in encode(asked, ["f"], levels, "i").collect()}
    assert slots == {1: [1, 3], 2: [0, 3], 3: [-1, 3]}
    model = OneHotLogistic(["f"], levels, [[1.0, 2.0, 3.0]], 0.5, 1.0)
    margins = {r.i: r.probability for r in model.predict(asked).collect()}
    assert all(abs(margins[i] - 1 / (1 + math.exp(-m))) < 1e-12 for i, m in ((1, 2.5), (2, 1.5), (3, 0.5)))


def test_search_fits_match_newton_solve(spark, tiny):
    from obligo.jobs.assemble import training_features
    train = M.assign(training_features(spark, tiny)).where("split = 'train'")
    weighted = M.collapsed_rows(train, ["fold"]).cache()
    levels = level_lists(weighted, M.FEATURES)
    fits = [Fit(c, fold) for c in (M.C_GRID[0], M.C_GRID[6], M.C_GRID[9]) for fold in (0, 3)]
    encoded = M.encoded_rows(weighted, levels)
    newton_fits(encoded, fits, list(map(len, levels)))
    frame = weighted.toPandas()
    order = [(f, None if v == MISSING_LEVEL else v) for f, known in zip(M.FEATURES, levels) for v in known]
    X, y = _design(frame, order), frame["var_rpta_alt"].to_numpy(float)
    accuracy = held_out_accuracy(encoded, fits)
    for f, got in zip(fits, accuracy):
        out = frame["fold"].to_numpy() == f.held_out
        w = frame["weight"].to_numpy(float)
        beta = _newton(X[~out], y[~out], w[~out], f.c, 200)
        assert np.allclose(f.beta, beta, atol=1e-4, rtol=1e-3)
        right = (X[out] @ beta[:-1] + beta[-1] > 0) == (y[out] > 0)
        assert abs(got - (w[out] * right).sum() / w[out].sum()) < 1e-9


@pytest.mark.parametrize("times", [20, 10_000])
def test_all_search_fits_converge_however_many_rows_there_are(spark, tiny, monkeypatch, times):
    """Weights stand for repeated rows; the mean coefficient of each feature is zero at the optimum."""
    from obligo.jobs.assemble import training_features
    weighted = M.collapsed_rows(M.assign(training_features(spark, tiny)).where("split = 'train'"), ["fold"])
    levels = level_lists(weighted, M.FEATURES)
    encoded = M.encoded_rows(weighted.withColumn(M.WEIGHT, F.col(M.WEIGHT) * times), levels)
    fits = newton_fits(encoded, [Fit(c, fold) for c in M.C_GRID for fold in range(5)], list(map(len, levels)))
    assert len(fits) == 50 and all(f.done for f in fits)
    ends = np.cumsum([len(known) for known in levels])
    for f in fits:
        assert all(abs(part.sum()) < 1e-6 for part in np.split(f.beta[:-1], ends[:-1]))
    monkeypatch.setattr(model_operator, "CURVATURE_BYTES", 1)
    alone, = newton_fits(encoded, [Fit(fits[-1].c, 4)], list(map(len, levels)))
    assert np.allclose(alone.beta, fits[-1].beta, atol=1e-4)


def test_the_search_seldom_sums_the_curvature(spark, tiny, monkeypatch):
    """Summing it costs far more than the rest of a pass, once for each fit."""
    weighted = M.collapsed_rows(M.assign(J.training_features(spark, tiny)).where("split = 'train'"), ["fold"])
    levels = level_lists(weighted, M.FEATURES)
    advance, summed = Fit.advance, []

    def counted(self, loss, gradient, curvature, tol):
        summed.append(curvature is not None)
        advance(self, loss, gradient, curvature, tol)

    monkeypatch.setattr(Fit, "advance", counted)
    encoded = M.encoded_rows(weighted.withColumn(M.WEIGHT, F.col(M.WEIGHT) * 20), levels)
    newton_fits(encoded, [Fit(c, fold) for c in M.C_GRID for fold in range(5)], list(map(len, levels)))
    assert sum(summed) < 0.6 * len(summed) and sum(summed) < 50 * 8


def test_training_rows_are_assembled_once_for_split_and_folds(spark, tiny):
    training = J.training_features(spark, tiny)
    assigned = M.assign(training)
    assert "Join" not in assigned._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(repr, assigned.select(*training.columns).collect())) == sorted(map(repr, training.collect()))


def test_stored_inputs_are_read_by_column(spark, tiny):
    stored = vars(J.stored_inputs(spark, tiny))
    plain = vars(A.prepare_inputs(read_sources(spark, tiny)))
    for name, df in stored.items():
        plan = df.select("nit_enmascarado")._jdf.queryExecution().optimizedPlan().toString()
        assert "Relation [" in plan and "Aggregate" not in plan and "Join" not in plan
        assert sorted(map(repr, df.collect())) == sorted(map(repr, plain[name].collect()))


def test_sources_are_cleaned_once_to_train_save_and_score(spark, tiny, monkeypatch):
    prepare, calls = A.prepare_inputs, []
    monkeypatch.setattr(A, "prepare_inputs", lambda *args, **options: calls.append(1) or prepare(*args, **options))
    assert J.score_with_saved_model(spark, tiny).count() == read_sources(spark, tiny)["scoring_list"].count()
    assert len(calls) == 1


def test_a_fit_that_stops_early_is_an_error(spark):
    rows = spark.createDataFrame([([0, 2], 1, 3.0, -1), ([1, 2], 0, 2.0, -1), ([0, 2], 0, 1.0, -1)],
                                 "slots array<int>, label int, weight double, fold int")
    with pytest.raises(NotConverged):
        newton_fits(rows, [Fit(1.0)], [2], steps=2)


def test_exact_split_size_and_partition_independence(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    a = exact_split(df, "k", 0.2, 123)
    b = exact_split(df.repartition(7), "k", 0.2, 123)
    assert a.filter(F.col("split") == "test").count() == math.ceil(0.2 * 1003)
    assert sorted(a.collect()) == sorted(b.collect())
    c = exact_split(df, "k", 0.2, 99)
    assert sorted(a.collect()) != sorted(c.collect())


def test_exact_split_small_inputs(spark):
    for n in (0, 1, 4, 5, 6):
        df = spark.range(0, n).withColumnRenamed("id", "k")
        assert exact_split(df, "k").filter(F.col("split") == "test").count() == math.ceil(0.2 * n)


def test_stratified_folds_are_balanced(spark):
    df = spark.range(0, 997).select(F.col("id").alias("k"), (F.col("id") % 7 == 0).cast("int").alias("y"))
    sizes = stratified_folds(df, "k", "y", 5).groupBy("y", "fold").count().collect()
    for y in (0, 1):
        counts = [r["count"] for r in sizes if r.y == y]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_binary_f1_from_known_counts(spark):
    rows = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] + [(0, 0)] * 3
    df = spark.createDataFrame(rows, "y int, prediction int")
    r = binary_f1(df, "y").first()
    assert (r.tp, r.fp, r.fn) == (2, 1, 1) and abs(r.f1 - 2 / 3) < 1e-12
    none = binary_f1(spark.createDataFrame([(0, 0)], "y int, prediction int"), "y").first()
    assert none.f1 == 0.0


def test_cv_folds_and_split_jobs(spark, tiny):
    split = J.train_test_split(spark, tiny)
    n = split.count()
    assert split.filter(F.col("split") == "test").count() == math.ceil(0.2 * n)
    folds = J.cv_folds(spark, tiny)
    assert folds.count() == n - math.ceil(0.2 * n)


def test_predictions_carry_every_scoring_row(spark, tiny):
    from obligo.jobs.assemble import scoring_features
    pred = J.predict_fixed_c(spark, tiny)
    assert pred.count() == scoring_features(spark, tiny).count()
    bad = pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)
                      | ((F.col("probability") > 0.5) != (F.col("prediction") == 1))).count()
    assert bad == 0
    assert isinstance(OneHotLogistic, type)


def test_obligation_split_keeps_each_id_on_one_side(spark, tiny):
    from obligo.jobs.assemble import training_features
    training = training_features(spark, tiny)
    assigned = M.assign(training, by_obligation=True).cache()
    assert assigned.count() == training.count()
    assert assigned.groupBy("ID").agg(F.count_distinct("split", F.coalesce("fold", F.lit(-1))).alias("n")
                                      ).filter("n > 1").count() == 0
    ids = assigned.select("ID", "var_rpta_alt", "split", "fold").distinct().collect()
    assert sum(r.split == "test" for r in ids) == math.ceil(0.2 * len(ids))
    assert all((r.fold is None) == (r.split == "test") for r in ids)
    for y in (0, 1):
        counts = [sum(r.fold == f and r.var_rpta_alt == y for r in ids) for f in range(5)]
        assert max(counts) - min(counts) <= 1


def test_cut_offs_are_refined_in_large_ranges(spark, monkeypatch):
    monkeypatch.setattr(sampling, "READ_KEYS", 3)
    monkeypatch.setattr(sampling, "BITS", 2)
    df = spark.range(0, 500).select(F.col("id").alias("k"), (F.col("id") % 3).cast("int").alias("y"))
    assert exact_split(df, "k", 0.3).filter("split = 'test'").count() == 150
    sizes = [r["count"] for r in stratified_folds(df, "k", "y", 4).groupBy("y", "fold").count().collect()]
    assert len(sizes) == 12 and max(sizes) - min(sizes) <= 1


def test_obligation_split_evaluation_reports_both_sides(spark, tiny):
    rows = {r.split: r for r in J.train_and_evaluate_by_obligation(spark, tiny).collect()}
    from obligo.jobs.assemble import training_features
    assert set(rows) == {"train", "test"}
    assert rows["train"].n_rows + rows["test"].n_rows == training_features(spark, tiny).count()
    assert all(0.0 <= r.f1 <= 1.0 for r in rows.values())


def test_rows_that_differ_in_label_and_fold_are_read_as_one(spark):
    rows = spark.createDataFrame([([0, 2], 1, 2.0, 0), ([0, 2], 0, 3.0, 1), ([0, 2], 1, 5.0, 1), ([1, 2], 0, 7.0, 0)],
                                 "slots array<int>, label int, weight double, fold int")
    found = {tuple(r.slots): (r.weights, r.ones) for r in model_operator.shared_rows(rows, [None, 0, 1]).collect()}
    assert found == {(0, 2): ([10.0, 8.0, 2.0], [7.0, 5.0, 2.0]), (1, 2): ([7.0, 0.0, 7.0], [0.0, 0.0, 0.0])}
