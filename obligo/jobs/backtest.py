"""The model job replayed for past label months, on what was known before each."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obligo.functions.columns import payment_class
from obligo.operators.history import latest_as_of
from obligo.operators.model import binary_f1
from obligo.operators.profile import union_all
from obligo.operators.sampling import fold_column
from obligo.plans import assemble as A
from obligo.plans import modeling as M
from obligo.plans import replay as R
from obligo.plans.prepare import active_payments
from obligo.plans.replay import MONTH
from obligo.session import checkpoint_dir, written
from obligo.sources.tables import KEY, read_sources

HISTORY = ["labelled_months", "payment_months", "customer_loads", "model_probabilities"]
#: Strength of the fits that are compared between months.
FIXED_C = 1.0
#: Percentages at which predictions may be cut.
THRESHOLDS = range(5, 100, 5)
#: Longest wait for late payment rows, in days.
LONGEST_WAIT = 30
DAY = 86_400_000_000


def label_months(labelled: DataFrame) -> list[int]:
    """The label months, oldest first; one entry per monthly run."""
    return sorted(r[0] for r in labelled.where(F.col(MONTH).isNotNull()).select(MONTH).distinct().collect())


def features_as_of_month(spark: SparkSession, root: str) -> DataFrame:
    """The features of every labelled obligation as a run at the start of its label month saw them."""
    return R.features_as_of(read_sources(spark, root, HISTORY))


@dataclass
class Replay:
    """Weighted training rows and rows to score of every label month."""

    training: DataFrame
    asked: DataFrame
    #: Label months, each with its number of training rows per label.
    months: dict[int, dict[int, int]]

    def trainable(self, month: int) -> bool:
        """Whether a month's history has two training rows of either label."""
        return min(self.months[month].get(label, 0) for label in (0, 1)) >= 2

    def of(self, month: int) -> tuple[DataFrame, DataFrame]:
        return tuple(df.where(F.col(MONTH) == month) for df in (self.training, self.asked))


def replay(spark: SparkSession, root: str, folds: bool = False) -> Replay:
    """Assemble both frames of all label months at once and store them as weighted rows.

    With ``folds`` the training rows of each month are also dealt to folds.
    """
    checkpoint_dir(spark)
    src = read_sources(spark, root, HISTORY)
    months = label_months(src["labelled_months"])
    training = R.training_as_of(src, months)
    if folds:
        # Each month and label is a stratum of its own, so all months are dealt together.
        stratum = F.concat_ws("/", F.col(MONTH).cast("string"), F.col(A.LABEL).cast("string"))
        training = written(training.withColumn("stratum", stratum))
        training = training.withColumn("fold", fold_column(training, M.ROW_KEY, "stratum", M.N_FOLDS, M.FOLD_SEED))
    weighted = M.materialize(M.collapsed_rows(training, [MONTH, *(["fold"] if folds else [])]))
    asked = M.materialize(M.collapsed_rows(R.features_as_of(src), [MONTH]))
    counts: dict = {m: {} for m in months}
    for r in weighted.groupBy(MONTH, A.LABEL).agg(F.sum(M.WEIGHT).alias("n")).collect():
        counts[r[MONTH]][r[A.LABEL]] = r.n
    return Replay(weighted, asked, counts)


def out_of_time_backtest(spark: SparkSession, root: str) -> DataFrame:
    """F1 of class 1 on every label month, by a model trained only on what was known before it.

    A month whose history has fewer than two training rows of either label has
    no model, so its strength and scores are null.
    """
    past = replay(spark, root, folds=True)
    results = []
    for month, counts in past.months.items():
        training, asked = past.of(month)
        scored = asked.agg(F.sum(M.WEIGHT), F.sum(F.when(F.col(A.LABEL) == 1, F.col(M.WEIGHT)).otherwise(0))).first()
        row = (month, sum(counts.values()), *scored)
        if not past.trainable(month):
            results.append((*row, None, None, None, None, None))
            continue
        model = M.fit(training, M.best_strength(M.search(training)))
        found = binary_f1(model.predict(asked), A.LABEL, weight_col=M.WEIGHT).first()
        results.append((*row, model.c, found.tp, found.fp, found.fn, found.f1))
    return spark.createDataFrame(results, f"{MONTH} int, n_train long, n_scored long, n_positive long, c double, "
                                          "tp long, fp long, fn long, f1 double")


def decision_threshold(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """Precision, recall and F1 of every label month at each threshold, by a model that had not seen the month.

    They are null for a month without a model.
    """
    past = replay(spark, root)
    parts = []
    for month in past.months:
        training, asked = past.of(month)
        parts.append(M.fit(training, c).predict(asked).drop("prediction") if past.trainable(month)
                     else asked.withColumn("probability", F.lit(None).cast("double")))
    rows = union_all(parts).select(MONTH, M.WEIGHT, (F.col(A.LABEL) == 1).alias("is_one"), "probability",
                                   F.explode(F.array(*[F.lit(t) for t in THRESHOLDS])).alias("threshold_pct"))
    said = F.col("probability") > F.col("threshold_pct") / 100

    def total(condition):
        """Rows that meet a condition, null if it is unknown for all of them."""
        return F.sum(F.when(condition, F.col(M.WEIGHT)).when(~condition, 0)).cast("bigint")

    counts = rows.groupBy(MONTH, "threshold_pct").agg(
        F.sum(M.WEIGHT).cast("bigint").alias("n_scored"), total(F.col("is_one")).alias("n_positive"),
        *[total(F.when(F.col("probability").isNotNull(), when)).alias(name) for name, when in {
            "tp": said & F.col("is_one"), "fp": said & ~F.col("is_one"), "fn": ~said & F.col("is_one")}.items()])

    def share(part, whole):
        return F.when(whole > 0, part / whole).when(whole == 0, 0.0)

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("*", share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"),
                         share(2 * tp, 2 * tp + fp + fn).alias("f1"))


def feature_ablation(spark: SparkSession, root: str, c: float = FIXED_C) -> DataFrame:
    """Loss on every label month when the model, trained on earlier data, lacks one of its features.

    A positive ``loss_change`` means that the feature helps.
    """
    past = replay(spark, root)
    sizes = {r[MONTH]: r.n for r in past.asked.groupBy(MONTH).agg(F.sum(M.WEIGHT).alias("n")).collect()}
    names, results = ["(none)", *A.FEATURES], []
    for month, n in sizes.items():
        if not past.trainable(month):
            results += [(month, name, n, None, None, None) for name in names]
            continue
        found = M.losses_without(*past.of(month), c)
        results += [(month, name, n, loss, loss - found[0][0], 2 * tp / (2 * tp + fp + fn) if tp else 0.0)
                    for name, (loss, tp, fp, fn) in zip(names, found, strict=True)]
    return spark.createDataFrame(results, f"{MONTH} int, left_out string, n_scored long, log_loss double, "
                                          "loss_change double, f1 double")


def payment_arrival_impact(spark: SparkSession, root: str) -> DataFrame:
    """Obligations whose payment features would differ if the monthly run did not wait for late payment rows.

    A run that waits d days sees what was loaded before the start (UTC) of day d
    after the first of the month.  Features change only when a row arrives, so
    each obligation is judged once per day with arrivals, not once per wait.
    """
    src = read_sources(spark, root, ["labelled_months", "payment_months"])
    per_month = [*KEY, MONTH]
    labelled = src["labelled_months"].select(*per_month).where(" and ".join(f"{c} is not null" for c in per_month)).distinct()
    asked = labelled.groupBy(*KEY).agg(F.collect_set(MONTH).alias("months"))
    payments = active_payments(src["payment_months"]).join(asked, KEY)
    payments = payments.withColumn(MONTH, F.explode(F.filter("months", lambda m: m >= R.known_from(F.col("fecha_corte")))))
    first = F.unix_date(F.make_date(F.expr(f"{MONTH} div 100").cast("int"), F.col(MONTH) % 100, F.lit(1)))
    late = F.floor((F.unix_micros("load_ts") - first.cast("bigint") * DAY) / DAY) + 1
    wait = F.least(F.greatest(late, F.lit(0)), F.lit(LONGEST_WAIT + 1)).cast("int")
    arrivals = R.payment_facts(payments.withColumn("wait", wait), F.col(MONTH), [*KEY, "wait"])
    start = labelled.withColumn("wait", F.lit(0))
    seen = latest_as_of(union_all([arrivals, start], fill=True), per_month, "wait", ["payment"], ["fechas"])

    def found(column: str):
        return F.when(R.is_monthly(), F.col(f"payment.row.{column}"))

    states = seen.select(*per_month, "wait", F.struct(found("ajustes_banco"), payment_class(found("porc_pago"))).alias("state"))
    days = Window.partitionBy(*per_month).orderBy("wait")
    whole = days.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    periods = states.select(MONTH, "wait", F.lead("wait", 1, LONGEST_WAIT + 1).over(days).alias("until"),
                            (~F.col("state").eqNullSafe(F.last("state").over(whole))).alias("differs"))
    changed = periods.where("differs").select(MONTH, F.explode(F.sequence("wait", F.col("until") - 1)).alias("wait_days"))
    runs = labelled.groupBy(MONTH).agg(F.count(F.lit(1)).alias("n_obligations")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(LONGEST_WAIT))).alias("wait_days"))
    counts = runs.join(changed.groupBy(MONTH, "wait_days").agg(F.count(F.lit(1)).alias("n")), [MONTH, "wait_days"], "left")
    n = F.coalesce("n", F.lit(0))
    return counts.select(MONTH, "wait_days", "n_obligations", n.alias("n_changed"),
                         (n / F.col("n_obligations")).alias("changed_share"))
