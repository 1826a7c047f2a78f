"""Model jobs: vocabulary, fixed-strength fit, search, evaluation and scoring."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.jobs.assemble import scoring_features, stored_inputs, training_features
from obligo.operators.model import binary_f1, level_counts, load_model, model_table, save_model
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.plans.assemble import FEATURES, ID, LABEL
from obligo.session import output_root
from obligo.sources.sinks import write_predictions
from obligo.sources.tables import convert_csv_sources, read_table

FIXED_C = 1.0


def collapsed_training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (label, 16 features) combinations of the training frame with their row counts."""
    return M.collapsed_rows(training_features(spark, root))


def one_hot_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every level of every feature in the training frame, null included, with its frequency."""
    return level_counts(M.collapsed_rows(training_features(spark, root)), FEATURES, M.WEIGHT)


def unseen_scoring_levels(spark: SparkSession, root: str) -> DataFrame:
    """Scoring feature values that training never shows (encoded as all zeros)."""
    seen = one_hot_levels(spark, root).select("feature", "level")
    scoring = level_counts(scoring_features(spark, root), FEATURES)
    return scoring.join(seen, (scoring.feature == seen.feature)
                        & scoring.level.eqNullSafe(seen.level), "left_anti")


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 split of the training rows with an exact test size."""
    return M.split(training_features(spark, root)).select(M.ROW_KEY, ID, LABEL, "split")


def cv_folds(spark: SparkSession, root: str) -> DataFrame:
    """Five stratified folds of the train rows."""
    assigned = M.assign(training_features(spark, root).select(M.ROW_KEY, LABEL))
    return assigned.where(F.col("split") == "train").select(M.ROW_KEY, LABEL, "fold")


def _fixed_model(spark: SparkSession, root: str, c: float = FIXED_C):
    weighted = M.materialize(M.collapsed_rows(training_features(spark, root)))
    return M.fit(weighted, c), weighted


def fit_logistic_fixed_c(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """Coefficient of every feature level, and the intercept, at strength ``c``."""
    model, weighted = _fixed_model(spark, root, c)
    weighted.unpersist()
    return spark.createDataFrame(model.coefficients(), "feature string, level string, coefficient double")


def predict_fixed_c(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """Probability of class 1 and predicted class of every obligation to score."""
    model, weighted = _fixed_model(spark, root, c)
    weighted.unpersist()
    scored = model.predict(scoring_features(spark, root))
    return scored.select("src_seq", ID, "probability", "prediction")


def prediction_reasons(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """How far each feature of an obligation to score moves its log-odds above or below the average.

    The average is that of the training rows, so a positive contribution speaks
    for class 1 more than usual.
    """
    cleaned = stored_inputs(spark, root)
    weighted = M.materialize(M.collapsed_rows(A.training_features(cleaned)))
    model = M.fit(weighted, c)
    average = M.mean_coefficients(model, weighted)
    weighted.unpersist()
    return model.reasons(A.scoring_features(read_table(spark, root, "scoring_list"), cleaned), average, ["src_seq", ID])


def f1_fixed_c(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """In-sample F1 of class 1 of the fixed-strength model on the training frame."""
    model, weighted = _fixed_model(spark, root, c)
    found = binary_f1(model.predict(weighted), LABEL, weight_col=M.WEIGHT).checkpoint()
    weighted.unpersist()
    return found


def cv_accuracy_by_c(spark: SparkSession, root: str) -> DataFrame:
    """Mean cross-validated accuracy for each of the ten strengths."""
    train = M.assign(training_features(spark, root)).where(F.col("split") == "train")
    weighted = M.materialize(M.collapsed_rows(train, ["fold"]))
    scores = M.search(weighted)
    weighted.unpersist()
    return spark.createDataFrame(scores, "c double, mean_accuracy double")


def selected_model(spark: SparkSession, root: str) -> DataFrame:
    """The strength chosen by cross-validation and the coefficients refit with it."""
    return model_table(spark, M.train_and_evaluate(training_features(spark, root)).model)


def train_and_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """F1 of class 1 on the train and test splits of the cross-validated model."""
    return M.train_and_evaluate(training_features(spark, root)).evaluation


def train_and_evaluate_by_obligation(spark: SparkSession, root: str) -> DataFrame:
    """F1 of class 1 on train and test when whole obligations are split.

    The training frame holds one row per payment month of an obligation, so
    a row split scores test rows of obligations whose other months were
    fitted.  Here 20% of the obligations (IDs) are held out, with folds of
    whole obligations, and the same search and refit run on the rest.
    """
    return M.train_and_evaluate(training_features(spark, root), by_obligation=True).evaluation


def score_and_export(spark: SparkSession, root: str, out_dir: str | None = None,
                     run_date: dt.date | None = None, model_path: str | None = None) -> DataFrame:
    """Train, score every obligation to score and write the dated prediction file.

    With ``model_path`` the model saved there by ``train_and_save`` is used
    and nothing is trained.
    """
    cleaned = stored_inputs(spark, root)
    model = load_model(spark, model_path) if model_path else M.train_and_evaluate(A.training_features(cleaned)).model
    scored = model.predict(A.scoring_features(read_table(spark, root, "scoring_list"), cleaned))
    predictions = scored.select(ID, F.col("prediction").alias(LABEL))
    return write_predictions(predictions, run_date or dt.date.today(), out_dir)


def train_and_save(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Train as ``train_and_evaluate``, write the model's coefficients to ``path`` and return the F1 table."""
    return _train_and_save(training_features(spark, root), path)


def _train_and_save(training: DataFrame, path: str) -> DataFrame:
    trained = M.train_and_evaluate(training)
    save_model(trained.model, training.sparkSession, path)
    return trained.evaluation


def evaluate_saved(spark: SparkSession, root: str, path: str) -> DataFrame:
    """F1 of a saved model on the train and test splits, without training."""
    rows = M.collapsed_rows(M.assign(training_features(spark, root)), ["split"])
    return M.evaluate(load_model(spark, path), rows)


def score_with_saved_model(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Probability and class of every obligation to score, by a saved model.

    Without ``path`` a model is first trained and saved in a new folder; the
    sources are then cleaned once for training and scoring.
    """
    if path is None:
        path = f"{output_root(spark)}/models/{uuid.uuid4().hex}"
        cleaned = stored_inputs(spark, root)
        _train_and_save(A.training_features(cleaned), path)
        rows = A.scoring_features(read_table(spark, root, "scoring_list"), cleaned)
    else:
        rows = scoring_features(spark, root)
    scored = load_model(spark, path).predict(rows, prediction_col=LABEL)
    return scored.select("src_seq", ID, "probability", LABEL)


def model_job_from_csv(spark: SparkSession, csv_root: str, out_dir: str | None = None,
                       run_date: dt.date | None = None) -> DataFrame:
    """The whole model job on CSV sources: features and predicted class of every obligation to score.

    Reads ``<csv_root>/<table>.csv`` for the five source tables, trains,
    predicts and writes the dated prediction file.
    """
    root = f"{output_root(spark)}/csv-sources/{uuid.uuid4().hex}"
    convert_csv_sources(spark, csv_root, root)
    cleaned = stored_inputs(spark, root)
    model = M.train_and_evaluate(A.training_features(cleaned)).model
    rows = A.scoring_features(read_table(spark, root, "scoring_list"), cleaned)
    scored = model.predict(rows, prediction_col=LABEL).drop("probability").checkpoint()
    write_predictions(scored.select(ID, LABEL), run_date or dt.date.today(), out_dir)
    return scored
