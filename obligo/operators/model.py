"""One-hot logistic classification of categorical rows, fitted exactly.

Every level seen in the fitting rows gets its own coefficient, a missing value
is a level of its own, no level is dropped, and a level never seen in fitting
counts as zero.  Equal rows are collapsed into weighted rows first, so each pass
scans distinct feature combinations instead of every source row.

The fit minimises ``C * sum(weight * logloss) + 0.5 * ||w||^2`` with an
unpenalised intercept.  One level of each feature is always on, which makes
first-order methods crawl, so the fit takes Newton steps: tasks sum gradient
and curvature over their rows, the small linear system is solved on the
driver.  Many fits (strengths, held-out folds) share each pass over the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obligo.session import send_package

# Text standing for a missing value while indexing; it cannot occur in data
# because it starts with a NUL character.
MISSING_LEVEL = "\u0000missing"
INTERCEPT = "(intercept)"
# Relative rounding error of a loss summed over many rows.
ROUNDING = 1e-15
# Curvature sums that a task keeps at a time; more fits take turns.
CURVATURE_BYTES = 256 << 20
# Cells of the one-hot matrix that a task holds at a time.
ONE_HOT_CELLS = 1 << 17
# The curvature is summed anew after steps longer than this, and after steps that did not
# shrink to this part of the one before.
SHORT_STEP, FAST = 0.1, 0.2
# Step at which a fit on all rows is near enough for the fits without a fold to begin there.
NEAR = 0.01


def level_text(c: str | Column) -> Column:
    """A feature value as level text: strings as they are, integers in plain decimal."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def levels_frame(df: DataFrame, features: list[str]) -> DataFrame:
    """Feature values as level text, missing values as the missing level."""
    return df.withColumns({f"_lvl_{c}": F.coalesce(level_text(c), F.lit(MISSING_LEVEL))
                           for c in features})


def collapse(df: DataFrame, cols: list[str], weight_col: str = "weight") -> DataFrame:
    """One row per distinct combination of ``cols`` (nulls equal), with its row count."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias(weight_col))


def level_counts(df: DataFrame, features: list[str], weight_col: str | None = None) -> DataFrame:
    """(feature, level, n_rows) for every value of every feature, null a level of its own."""
    long = df.select(*[level_text(c).alias(c) for c in features],
                     *([F.col(weight_col)] if weight_col else [])).unpivot(
        [weight_col] if weight_col else [], features, "feature", "level")
    n = F.sum(weight_col) if weight_col else F.count(F.lit(1))
    return long.groupBy("feature", "level").agg(n.cast("bigint").alias("n_rows"))


@dataclass
class OneHotLogistic:
    """A fitted one-hot logistic model as a coefficient table.

    ``levels[j]`` are the level texts of feature ``j`` (the missing level for
    null) and ``weights[j]`` their coefficients.  Scoring looks each row's
    levels up in one small literal map per feature, so it runs inside
    generated code with no vectors and no Python; a level absent from the
    map contributes 0.
    """
    features: list[str]
    levels: list[list[str]]
    weights: list[list[float]]
    intercept: float
    c: float

    def margin(self) -> Column:
        """Linear predictor ``b + sum of the row's level coefficients`` over level columns."""
        total = F.lit(self.intercept)
        for f, levels, weights in zip(self.features, self.levels, self.weights):
            if not levels:
                continue
            lookup = F.create_map(*[x for lvl, w in zip(levels, weights)
                                    for x in (F.lit(lvl), F.lit(float(w)))])
            total = total + F.coalesce(F.try_element_at(lookup, F.col(f"_lvl_{f}")), F.lit(0.0))
        return total

    def predict(self, df: DataFrame, probability_col: str = "probability",
                prediction_col: str = "prediction") -> DataFrame:
        """Input columns plus the probability of class 1 and the 0/1 class
        (1 when the probability exceeds 0.5)."""
        keep = list(df.columns)
        p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))
        return levels_frame(df, self.features).select(*keep, p1.alias("_p1")).select(
            *keep, F.col("_p1").alias(probability_col),
            (F.col("_p1") > 0.5).cast("int").alias(prediction_col))

    def reasons(self, df: DataFrame, average: dict[str, float], keep: list[str]) -> DataFrame:
        """``keep`` and one row per feature: its level, its part in the row's log-odds above
        ``average`` (mean coefficient per feature), and its position, the greatest part first."""
        parts = []
        for f, levels, weights in zip(self.features, self.levels, self.weights):
            lookup = F.create_map(*[x for lvl, w in zip(levels, weights) for x in (F.lit(lvl), F.lit(float(w)))])
            part = F.coalesce(F.try_element_at(lookup, F.col(f"_lvl_{f}")), F.lit(0.0)) - F.lit(average[f])
            parts.append(F.struct((-part).alias("below"), F.lit(f).alias("feature"), level_text(f).alias("level")))
        ranked = levels_frame(df, self.features).select(*keep, F.posexplode(F.array_sort(F.array(*parts))).alias("at", "part"))
        return ranked.select(*keep, "part.feature", "part.level", (-F.col("part.below")).alias("contribution"),
                             (F.col("at") + 1).alias("position"))

    def coefficients(self) -> list[tuple[str, str | None, float]]:
        """(feature, level, coefficient) for every level, then the intercept."""
        out = [(f, None if lvl == MISSING_LEVEL else lvl, float(w))
               for f, levels, weights in zip(self.features, self.levels, self.weights)
               for lvl, w in zip(levels, weights)]
        out.append((INTERCEPT, None, float(self.intercept)))
        return out


def level_lists(df: DataFrame, features: list[str]) -> list[list[str]]:
    """Level texts of each feature in ``df``, in order, the missing level for null."""
    found: dict[str, list[str]] = {f: [] for f in features}
    for r in level_counts(df, features).collect():
        found[r.feature].append(MISSING_LEVEL if r.level is None else r.level)
    return [sorted(found[f]) for f in features]


def encode(df: DataFrame, features: list[str], levels: list[list[str]], *keep: str) -> DataFrame:
    """``keep`` and ``slots``: the position of each feature's level in the coefficient
    vector, with the intercept's position last.  Unknown levels have position -1."""
    slots, start = [], 0
    for f, known in zip(features, levels, strict=True):
        places = F.create_map(*[x for i, level in enumerate(known, start) for x in (F.lit(level), F.lit(i))])
        slots.append(F.coalesce(F.try_element_at(places, F.col(f"_lvl_{f}")), F.lit(-1)) if known else F.lit(-1))
        start += len(known)
    return levels_frame(df, features).select(*keep, F.array(*slots, F.lit(start)).alias("slots"))


class NotConverged(RuntimeError):
    """A fit was still moving after the allowed number of steps."""


@dataclass
class Fit:
    """One logistic fit: its strength, the fold and the feature it leaves out, and its state."""

    c: float
    held_out: int | None = None
    #: Number of the feature whose coefficients stay zero.
    without: int | None = None
    beta: np.ndarray = field(default_factory=lambda: np.zeros(0))
    step: np.ndarray = field(default_factory=lambda: np.zeros(0))
    loss: float = np.inf
    flat: bool = False
    done: bool = False
    #: Whether the next pass has to sum the curvature.
    curved: bool = True
    #: The linear system of the last curvature.
    system: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    #: For each feature the levels that the fitted rows show.
    seen: list[np.ndarray] = field(default_factory=list)
    #: Coefficients that stay zero.
    fixed: np.ndarray = field(default_factory=lambda: np.arange(0))

    def start(self, widths: list[int]) -> None:
        """Begin at zero, for features with these numbers of levels."""
        self.beta, self.step, self.loss = np.zeros(1 + sum(widths)), np.zeros(0), np.inf
        self.flat, self.done, self.curved = False, False, True
        ends = np.cumsum(widths)
        self.seen = [np.arange(end - width, end) for end, width in zip(ends, widths, strict=True)]
        self.fixed = self.seen.pop(self.without) if self.without is not None else np.arange(0)

    def centred(self, beta: np.ndarray) -> np.ndarray:
        """The same scores with each feature's mean coefficient moved to the intercept.

        Every row has one level of each feature, so only the penalty tells such
        models apart, and it is least for coefficients that sum to zero.
        """
        for levels in self.seen:
            if len(levels):
                mean = beta[levels].mean()
                beta[levels] -= mean
                beta[-1] += mean
        return beta

    def advance(self, loss: float, gradient: np.ndarray, curvature: np.ndarray | None, tol: float) -> None:
        """Take a Newton step from the sums at ``beta``, or halve the last one if it went too far.

        Without ``curvature`` the last one serves again, which is enough while steps
        are short and shrink fast.  The fit is done when the step is shorter than
        ``tol``, or when what two steps could still save is lost in the rounding of
        the loss itself, which grows with the strength and the number of rows.
        """
        penalty = np.r_[np.ones(len(self.beta) - 1), 0.0]
        loss = self.c * loss + 0.5 * float((penalty * self.beta ** 2).sum())
        if loss > self.loss + 1e-9 * abs(self.loss):
            self.step = self.step / 2
            self.beta = self.beta + self.step
            self.curved = True
            return
        if curvature is not None:
            if np.isinf(self.loss):
                shown = np.diag(curvature) > 0
                self.seen = [levels[shown[levels]] for levels in self.seen]
            self.system = self.c * curvature + np.diag(penalty)
            for levels in self.seen:
                # An exact step keeps the sum of a feature's coefficients; this holds it against rounding.
                self.system[np.ix_(levels, levels)] += np.diag(self.system)[levels].mean() if len(levels) else 0.0
            self.system[self.fixed] = self.system[:, self.fixed] = 0.0
            self.system[self.fixed, self.fixed] = 1.0
        self.loss = loss
        slope = self.c * gradient + penalty * self.beta
        slope[self.fixed] = 0.0
        before, last = self.beta, np.abs(self.step).max() if len(self.step) else np.inf
        self.beta = self.centred(before - np.linalg.solve(self.system, slope))
        self.step = before - self.beta
        length = np.abs(self.step).max()
        self.curved = bool(length > SHORT_STEP or length > FAST * last)
        flat = abs(float(slope @ self.step)) < ROUNDING * abs(loss)
        self.done = bool(length < tol or (flat and self.flat))
        self.flat = flat


def rows_of(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Slots as a matrix, then label, weight and fold of each encoded row."""
    return matrix_of(batch, "slots"), *(batch.column(c).to_numpy(zero_copy_only=False).astype(float) for c in ("label", "weight", "fold"))


def shared_rows(encoded: DataFrame, left_out: list[int | None]) -> DataFrame:
    """Encoded rows with equal slots as one row, as the passes of several fits read them.

    ``weights`` and ``ones`` hold, for each fold of ``left_out`` (None for no fold), the weight of
    the rows outside that fold and how much of it has label 1.
    """
    kept = [F.col("weight") if fold is None else F.when(F.col("fold") != fold, F.col("weight")).otherwise(0.0)
            for fold in left_out]
    sums = [F.sum(c).alias(f"weight_{i}") for i, c in enumerate(kept)]
    ones = [F.sum(c * F.col("label")).alias(f"ones_{i}") for i, c in enumerate(kept)]
    rows = encoded.repartition(encoded.rdd.getNumPartitions(), "slots").groupBy("slots").agg(*sums, *ones)
    return rows.select("slots", F.array(*[f"weight_{i}" for i in range(len(kept))]).alias("weights"),
                       F.array(*[f"ones_{i}" for i in range(len(kept))]).alias("ones"))


def matrix_of(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def newton_fits(encoded: DataFrame, fits: list[Fit], widths: list[int], tol: float = 1e-8,
                steps: int = 100) -> list[Fit]:
    """Fit all of ``fits`` on the same encoded rows, each on the folds it does not leave out.

    ``encoded`` has ``slots``, ``label``, ``weight`` and ``fold``; ``widths`` counts the levels
    of each feature.  Rows that differ only in label and fold are read as one, and fits
    share their passes over the rows as far as their sums fit in memory.  Those that leave out a fold begin near the fit on all rows with the
    same strength, which is close to theirs; where a fit begins does not change where it
    ends.  Raises ``NotConverged`` if a fit still moves after ``steps`` passes.
    """
    send_package(encoded.sparkSession)
    left_out = list(dict.fromkeys([None, *(f.held_out for f in fits)]))
    rows = shared_rows(encoded, left_out).persist(StorageLevel.MEMORY_AND_DISK)
    together = max(1, CURVATURE_BYTES // (8 * (1 + sum(widths)) ** 2))
    for i in range(0, len(fits), together):
        fit_together(rows, left_out, fits[i:i + together], widths, tol, steps)
    rows.unpersist()
    return fits


def fit_together(rows: DataFrame, left_out: list[int | None], fits: list[Fit], widths: list[int], tol: float,
                 steps: int) -> None:
    """Fit ``fits`` on rows made by ``shared_rows``, all in the same passes."""
    size = 1 + sum(widths)
    whole = {(f.c, f.without): Fit(f.c, without=f.without) for f in fits if f.held_out is not None}
    for f in [*whole.values(), *fits]:
        f.start(widths)
    if len(whole) < len(fits):
        descend(rows, left_out, list(whole.values()), size, NEAR, steps)
        for f in fits:
            if f.held_out is not None:
                f.beta = whole[f.c, f.without].beta.copy()
    descend(rows, left_out, fits, size, tol, steps)


def descend(shared: DataFrame, left_out: list[int | None], fits: list[Fit], size: int, tol: float, steps: int) -> None:
    """Take shared passes over the rows until each of the started ``fits`` moves less than ``tol``."""
    def sums(batches):
        beta = np.stack([f.beta for _, f in open_fits], axis=1)
        own = [left_out.index(f.held_out) for _, f in open_fits]
        loss, slopes = np.zeros(len(open_fits)), np.zeros(beta.shape)
        curves = {at: np.zeros((size, size)) for at, (_, f) in enumerate(open_fits) if f.curved}
        rows = max(1, ONE_HOT_CELLS // size)
        for part in (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows)):
            slots, weights, ones = (matrix_of(part, c) for c in ("slots", "weights", "ones"))
            one_hot = np.zeros((len(slots), size))
            one_hot[np.arange(len(slots))[:, None], slots] = 1.0
            used, of_one = weights[:, own], ones[:, own]
            score = one_hot @ beta
            odds = np.exp(-np.abs(score))
            p = np.where(score > 0, 1.0, odds) / (1 + odds)
            # All parts of the loss are positive, so none is lost in the rounding of another.
            loss += (used * np.log1p(odds) + np.where(score > 0, used - of_one, of_one) * np.abs(score)).sum(axis=0)
            slopes += one_hot.T @ (used * p - of_one)
            for at, total in curves.items():
                root = one_hot * np.sqrt(used[:, at] * p[:, at] * (1 - p[:, at]))[:, None]
                total += root.T @ root
        found = [np.r_[slopes[:, at], curves[at].ravel() if at in curves else []] for at in range(len(open_fits))]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in open_fits], pa.int32()), pa.array(loss),
                                          pa.array([x.tobytes() for x in found], pa.binary())], ["fit", "loss", "sums"])

    def add(table: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(x) for x in table["sums"].to_pylist()], axis=0)
        return pa.table({"fit": table["fit"][:1], "loss": [float(np.sum(table["loss"].to_numpy()))],
                         "sums": [total.tobytes()]})

    schema = "fit int, loss double, sums binary"
    for _ in range(steps):
        open_fits = [(i, f) for i, f in enumerate(fits) if not f.done]
        if not open_fits:
            return
        # One row per fit comes back, however many rows and tasks there are.
        for r in shared.mapInArrow(sums, schema).groupBy("fit").applyInArrow(add, schema).collect():
            found = np.frombuffer(r.sums)
            fits[r.fit].advance(r.loss, found[:size], found[size:].reshape(size, size) if len(found) > size else None, tol)
    if not all(f.done for f in fits):
        raise NotConverged(f"{sum(not f.done for f in fits)} of {len(fits)} fits still move after {steps} steps")


def held_out_accuracy(encoded: DataFrame, fits: list[Fit]) -> list[float]:
    """Share of weight that each fit predicts rightly in the fold it left out."""
    def hits(batches):
        total = np.zeros((len(fits), 2))
        for batch in batches:
            slots, y, weight, fold = rows_of(batch)
            for i, f in enumerate(fits):
                right = (f.beta[slots].sum(axis=1) > 0) == (y > 0)
                own = weight * (fold == f.held_out)
                total[i] += (own * right).sum(), own.sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), *map(pa.array, total.T)],
                                         ["fit", "right", "weight"])

    rows = (encoded.mapInArrow(hits, "fit int, right double, weight double").groupBy("fit")
            .agg(F.sum("right").alias("right"), F.sum("weight").alias("weight")).collect())
    found = {r.fit: r.right / r.weight if r.weight else 0.0 for r in rows}
    return [found[i] for i in range(len(fits))]


def held_out_loss(encoded: DataFrame, fits: list[Fit]) -> list[tuple[float, int, int, int]]:
    """Mean log loss of each fit on other rows, with tp, fp and fn of class 1.

    Levels that the fit has not seen count as zero.
    """
    def sums(batches):
        total = np.zeros((len(fits), 5))
        for batch in batches:
            slots, y, weight, _ = rows_of(batch)
            for i, f in enumerate(fits):
                # Position -1, an unknown level, finds the zero at the end.
                score = np.r_[f.beta, 0.0][slots].sum(axis=1)
                said, is_one = score > 0, y > 0
                total[i] += [(weight * part).sum() for part in (
                    np.logaddexp(0, score) - y * score, np.ones(len(y)), said & is_one, said & ~is_one, ~said & is_one)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(fits)), pa.int32()), *map(pa.array, total.T)],
                                         ["fit", "loss", "weight", "tp", "fp", "fn"])

    names = ["loss", "weight", "tp", "fp", "fn"]
    rows = (encoded.mapInArrow(sums, "fit int, " + ", ".join(f"{n} double" for n in names)).groupBy("fit")
            .agg(*[F.sum(n).alias(n) for n in names]).collect())
    found = {r.fit: (r.loss / r.weight, int(r.tp), int(r.fp), int(r.fn)) for r in rows}
    return [found[i] for i in range(len(fits))]


def as_table(features: list[str], levels: list[list[str]], fitted: Fit) -> OneHotLogistic:
    """A fit as a coefficient table."""
    ends = np.cumsum([len(known) for known in levels])
    weights = [part.tolist() for part in np.split(fitted.beta[:-1], ends[:-1])]
    return OneHotLogistic(list(features), levels, weights, float(fitted.beta[-1]), fitted.c)


def model_table(spark: SparkSession, model: OneHotLogistic) -> DataFrame:
    """``feature, level, c, coefficient`` of every level and of the intercept."""
    return spark.createDataFrame([(f, level, model.c, w) for f, level, w in model.coefficients()],
                                 "feature string, level string, c double, coefficient double")


def save_model(model: OneHotLogistic, spark: SparkSession, path: str) -> None:
    """Write the coefficient table, with the order of the features, to a new folder."""
    place = F.create_map(*[x for i, f in enumerate(model.features) for x in (F.lit(f), F.lit(i))])
    model_table(spark, model).withColumn("place", F.try_element_at(place, F.col("feature"))).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> OneHotLogistic:
    """A model written by ``save_model``."""
    rows = spark.read.parquet(path).orderBy("place", "level").collect()
    intercept = next(r for r in rows if r.feature == INTERCEPT)
    features = list(dict.fromkeys(r.feature for r in rows if r.feature != INTERCEPT))
    own = [[r for r in rows if r.feature == f] for f in features]
    return OneHotLogistic(features, [[MISSING_LEVEL if r.level is None else r.level for r in part] for part in own],
                          [[r.coefficient for r in part] for part in own], intercept.coefficient, intercept.c)


def binary_f1(scored: DataFrame, label: str, prediction: str = "prediction",
              weight_col: str | None = None, group: list[str] | None = None) -> DataFrame:
    """tp, fp, fn and F1 of class 1 (0 when undefined), optionally per group and weighted."""
    w = F.col(weight_col) if weight_col else F.lit(1)
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = scored.groupBy(*(group or [])).agg(
        F.sum(F.when(p & y, w).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(p & ~y, w).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~p & y, w).otherwise(0)).cast("bigint").alias("fn"))
    denom = 2 * F.col("tp") + F.col("fp") + F.col("fn")
    return counts.withColumn("f1", F.when(denom > 0, 2 * F.col("tp") / denom)
                             .otherwise(F.lit(0.0)))
