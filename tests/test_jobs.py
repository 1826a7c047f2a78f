"""The main jobs end to end: search, evaluation, prediction file, saved model, CSV sources, reports."""

import datetime as dt
import glob
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from obligo.jobs import explore
from obligo.jobs import expected_sql as R
from obligo.jobs import model as J
from obligo.jobs.assemble import scoring_features, training_features
from obligo.plans import modeling as M
from obligo.sources.extract import UnreadableCsv, read_csv
from obligo.sources.tables import SOURCE_TABLES, SchemaMismatch, read_table
from tests.compare import duck, rows_of_spark

RUN_DATE = dt.date(2024, 1, 5)


@pytest.fixture(scope="module")
def saved(spark, tiny, tmp_path_factory):
    """A trained and saved model with its evaluation."""
    path = str(tmp_path_factory.mktemp("model") / "m")
    return path, {r.split: r for r in J.train_and_save(spark, tiny, path).collect()}


def text_of(folder):
    """The prediction file: its parts in name order."""
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{folder}/part-*")))


def test_search_scores_every_strength_and_the_best_is_selected(spark, tiny):
    scores = {r.c: r.mean_accuracy for r in J.cv_accuracy_by_c(spark, tiny).collect()}
    np.testing.assert_allclose(sorted(scores), M.C_GRID)
    counts = training_features(spark, tiny).groupBy("var_rpta_alt").count().collect()
    majority = max(r["count"] for r in counts) / sum(r["count"] for r in counts)
    # At the weakest strength the model all but predicts the larger class.
    assert abs(scores[M.C_GRID[0]] - majority) < 0.05 and max(scores.values()) >= scores[M.C_GRID[0]]
    chosen = J.selected_model(spark, tiny).collect()
    assert {r.c for r in chosen} == {M.best_strength(list(scores.items()))}
    assert sum(r.feature == "(intercept)" for r in chosen) == 1


def test_evaluation_counts_what_the_saved_model_predicts(spark, tiny, saved):
    path, evaluation = saved
    rows = M.assign(training_features(spark, tiny))
    found = J.load_model(spark, path).predict(rows).select("split", "var_rpta_alt", "prediction").collect()
    for split in ("train", "test"):
        pairs = [(r.var_rpta_alt, r.prediction) for r in found if r.split == split]
        hit, wrong = pairs.count((1, 1)), pairs.count((1, 0)) + pairs.count((0, 1))
        assert evaluation[split].n_rows == len(pairs)
        assert abs(evaluation[split].f1 - (2 * hit / (2 * hit + wrong) if hit + wrong else 0)) < 1e-9
    again = {r.split: r for r in J.evaluate_saved(spark, tiny, path).collect()}
    assert again == evaluation
    assert {r.split: r for r in J.train_and_evaluate(spark, tiny).collect()} == evaluation


def test_saved_model_scores_by_its_coefficients(spark, tiny, saved):
    table = {(r.feature, r.level): r.coefficient for r in spark.read.parquet(saved[0]).collect()}
    got = {r.src_seq: r for r in J.score_with_saved_model(spark, tiny, saved[0]).collect()}
    rows = scoring_features(spark, tiny).collect()
    assert len(got) == len(rows)
    for r in rows:
        margin = table["(intercept)", None] + sum(
            table.get((f, None if r[f] is None else str(r[f])), 0.0) for f in M.FEATURES)
        p = 1 / (1 + np.exp(-margin))
        assert abs(got[r.src_seq].probability - p) < 1e-9 and got[r.src_seq].var_rpta_alt == int(p > 0.5)


def test_prediction_file_holds_every_obligation_and_is_replaced(spark, tiny, saved, tmp_path):
    folder = str(tmp_path)
    for _ in range(2):
        rows = J.score_and_export(spark, tiny, folder, RUN_DATE, saved[0]).collect()
    assert os.listdir(folder) == ["respuesta_corrida_2024_1_5.txt"]
    head, *lines = text_of(f"{folder}/respuesta_corrida_2024_1_5.txt").splitlines()
    assert head == "ID var_rpta_alt"
    assert sorted(lines) == sorted(f"{r.ID} {r.var_rpta_alt}" for r in rows)
    assert sorted(x.split(" ")[0] for x in lines) == sorted(r.ID for r in scoring_features(spark, tiny).collect())
    assert {x.split(" ")[1] for x in lines} <= {"0", "1"}


def test_model_job_reads_csv_like_parquet(spark, tiny, tmp_path):
    for name in SOURCE_TABLES:
        df = read_table(spark, tiny, name)
        # Other column order and one more column, as exports may have.
        (df.select(*reversed(df.columns), F.lit("x").alias("extra")).write.option("header", True)
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(str(tmp_path / f"{name}.csv")))
    got = J.model_job_from_csv(spark, str(tmp_path), str(tmp_path / "runs"), RUN_DATE)
    expected = scoring_features(spark, tiny)
    assert sorted(rows_of_spark(got.select(*expected.columns)), key=repr) == sorted(rows_of_spark(expected), key=repr)
    assert len(text_of(str(tmp_path / "runs/respuesta_corrida_2024_1_5.txt")).splitlines()) == got.count() + 1


def test_csv_columns_are_found_by_name_and_faults_reported(spark, tmp_path):
    # Made-up file with a line break, a comma and a quote inside fields, and missing-value tokens.
    path = tmp_path / "t.csv"
    path.write_text('b,more,src_seq\n"a ""b"", c\nd",1,7\nNA,2,\n " x ",3,9\n', encoding="utf-8")
    schema = "src_seq long, b string"
    declared = spark.createDataFrame([], schema).schema
    assert sorted(map(tuple, read_csv(spark, str(path), declared).collect()), key=str) == sorted(
        [(7, 'a "b", c\nd'), (None, None), (9, ' " x "')], key=str)
    path.write_text("b,src_seq\nx,1O\ny,2\n")
    with pytest.raises(UnreadableCsv, match="1 in src_seq, such as '1O'"):
        read_csv(spark, str(path), declared)
    path.write_text("b,c\nx,1\n")
    with pytest.raises(UnreadableCsv, match="missing column src_seq"):
        read_csv(spark, str(path), declared)


def test_tables_with_a_wrong_column_are_refused(spark, tiny, tmp_path):
    df = read_table(spark, tiny, "scoring_list")
    df.withColumn("src_seq", F.col("src_seq").cast("string")).drop("fecha_var_rpta_alt").write.parquet(
        str(tmp_path / "scoring_list.parquet"))
    with pytest.raises(SchemaMismatch, match="src_seq is string.*missing column fecha_var_rpta_alt"):
        read_table(spark, str(tmp_path), "scoring_list")


def test_in_sample_f1_of_the_fixed_model(spark, tiny):
    found = J.f1_fixed_c(spark, tiny).first()
    rows = M.fit(M.collapsed_rows(training_features(spark, tiny)), 1.0).predict(training_features(spark, tiny)).collect()
    pairs = [(r.var_rpta_alt, r.prediction) for r in rows]
    assert (found.tp, found.fp, found.fn) == (pairs.count((1, 1)), pairs.count((0, 1)), pairs.count((1, 0)))


def test_approximate_counts_stay_near_the_exact_ones(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(R.DISTINCT_CUSTOMERS).fetchall()}
    for r in explore.approx_distinct_customers(spark, sf001).collect():
        assert abs(r[1] - exact[r[0]]) <= 0.06 * exact[r[0]] + 1
    exact = {r[:-1]: r[-1] for r in duck(sf001).execute(R.CUSTOMERS_PER_GROUP).fetchall()}
    for r in map(tuple, explore.approx_customers_per_group(spark, sf001).collect()):
        assert abs(r[-1] - exact[r[:-1]]) <= 0.06 * exact[r[:-1]] + 1


def test_approximate_quartiles_stay_near_the_exact_ranks(spark, sf001):
    found = {r.column_name: r for r in explore.approx_numeric_summary(spark, sf001).collect()}
    assert set(found) == set(explore.PAYMENT_AMOUNTS)
    for column, r in found.items():
        values = sorted(x[0] for x in read_table(spark, sf001, "payment_months").select(column).collect()
                        if x[0] is not None and x[0] == x[0])
        assert (r.n, r.min, r.max) == (len(values), values[0], values[-1])
        for q, got in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(values, got, "left"), np.searchsorted(values, got, "right")
            assert low / len(values) - 0.01 <= q <= high / len(values) + 0.01


def test_exploration_report_lists_what_it_wrote(spark, tiny, tmp_path):
    index = {r.report: r.n_rows for r in explore.exploration_report(spark, tiny, str(tmp_path)).collect()}
    assert set(index) == {job.__name__ for job in (*explore.EXPLORATION_REPORTS, explore.products_per_segment,
                                                   explore.review_extract)}
    assert index == {name: spark.read.parquet(str(tmp_path / name)).count() for name in index}
