"""Training, model search, evaluation and scoring on the assembled frames.

Rows are marked with their split and fold, then collapsed once into weighted
distinct rows.  That small stored frame serves the search over strengths, the
refit and the evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.operators.model import (Fit, OneHotLogistic, as_table, binary_f1, collapse, encode,
                                    held_out_accuracy, held_out_loss, level_counts, level_lists, newton_fits)
from obligo.operators.sampling import exact_split, fold_column, split_condition
from obligo.plans.assemble import FEATURES, ID, LABEL
from obligo.session import written

# Ten regularisation strengths, log-spaced from 1e-4 to 1e4.
C_GRID = [10 ** (-4 + 8 * k / 9) for k in range(10)]
SPLIT_SEED = 123
FOLD_SEED = 124
TEST_SHARE = 0.2
N_FOLDS = 5
ROW_KEY = "pay_src_seq"
WEIGHT = "weight"
# Weighted rows per task of a fitting pass.
ROWS_PER_PARTITION = 100_000


def materialize(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder (cutting its lineage, so a
    lost executor recomputes from stored data), with a partition count sized
    to its row count, and keep it cached until ``unpersist``."""
    stored = written(df)
    rows = stored.count()
    spread = min(df.sparkSession.sparkContext.defaultParallelism, -(-rows // 1000))
    return stored.repartition(max(1, spread, -(-rows // rows_per_partition))).persist(StorageLevel.MEMORY_AND_DISK)


def collapsed_rows(training: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Equal training rows collapsed into one weighted row each."""
    return collapse(training, (extra or []) + [LABEL] + FEATURES, WEIGHT)


def encoded_rows(weighted: DataFrame, levels: list[list[str]]) -> DataFrame:
    """Weighted rows as the fits read them; ``fold`` is -1 where there is none."""
    fold = F.coalesce("fold", F.lit(-1)) if "fold" in weighted.columns else F.lit(-1)
    rows = weighted.select(*FEATURES, F.col(LABEL).alias("label"), F.col(WEIGHT).cast("double").alias("weight"),
                           fold.alias("fold"))
    return encode(rows, FEATURES, levels, "label", "weight", "fold").persist(StorageLevel.MEMORY_AND_DISK)


def fit(weighted: DataFrame, c: float) -> OneHotLogistic:
    """The exact fit on weighted rows at strength ``c``."""
    levels = level_lists(weighted, FEATURES)
    encoded = encoded_rows(weighted, levels)
    fitted, = newton_fits(encoded, [Fit(c)], [len(known) for known in levels])
    encoded.unpersist()
    return as_table(FEATURES, levels, fitted)


def losses_without(train: DataFrame, other: DataFrame, c: float) -> list[tuple[float, int, int, int]]:
    """Log loss, tp, fp and fn on ``other`` of the fit with all features, then without each of them.

    All fits share their passes over the weighted rows.
    """
    levels = level_lists(train, FEATURES)
    encoded = encoded_rows(train, levels)
    fits = newton_fits(encoded, [Fit(c, without=i) for i in (None, *range(len(FEATURES)))], [len(known) for known in levels])
    encoded.unpersist()
    asked = encoded_rows(other, levels)
    found = held_out_loss(asked, fits)
    asked.unpersist()
    return found


def mean_coefficients(model: OneHotLogistic, weighted: DataFrame) -> dict[str, float]:
    """Mean over the weighted rows of the coefficient of each feature's level."""
    known = {(f, level): w for f, level, w in model.coefficients()}
    total, sums = {}, dict.fromkeys(model.features, 0.0)
    for r in level_counts(weighted, model.features, WEIGHT).collect():
        sums[r.feature] += known[r.feature, r.level] * r.n_rows
        total[r.feature] = total.get(r.feature, 0) + r.n_rows
    return {f: s / total[f] if f in total else 0.0 for f, s in sums.items()}


def split(training: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE
          ) -> DataFrame:
    return exact_split(training, ROW_KEY, test_share, seed)


def assign(training: DataFrame, by_obligation: bool = False) -> DataFrame:
    """Every training row with its ``split`` and, in the train split, its ``fold``.

    Payment rows are drawn one by one, or whole obligations (IDs) with
    ``by_obligation``.  The rows are assembled and written once; only keys and labels
    are read to find the cut-offs.
    """
    training = written(training)
    key = ID if by_obligation else ROW_KEY
    keys = training.select(key, LABEL)
    keys = keys.distinct().checkpoint() if by_obligation else keys
    test = split_condition(keys, key, TEST_SHARE, SPLIT_SEED)
    fold = fold_column(keys.where(~test), key, LABEL, N_FOLDS, FOLD_SEED)
    return training.withColumns({"split": F.when(test, F.lit("test")).otherwise(F.lit("train")),
                                 "fold": F.when(~test, fold)})


def search(train: DataFrame, cs: list[float] = C_GRID, k: int = N_FOLDS) -> list[tuple[float, float]]:
    """Mean held-out accuracy of each strength on weighted rows with ``fold``.

    Levels come from all rows, so a level that only the held-out fold shows has
    coefficient 0.
    """
    levels = level_lists(train, FEATURES)
    encoded = encoded_rows(train, levels)
    fits = newton_fits(encoded, [Fit(c, f) for c in cs for f in range(k)],
                       [len(known) for known in levels])
    accuracy = held_out_accuracy(encoded, fits)
    encoded.unpersist()
    return [(c, sum(accuracy[i * k:(i + 1) * k]) / k) for i, c in enumerate(cs)]


def best_strength(scores: list[tuple[float, float]]) -> float:
    """Highest mean accuracy; the smallest strength on ties."""
    best = max(a for _, a in scores)
    return min(c for c, a in scores if a == best)


@dataclass
class Trained:
    """Outcome of the model search: the refit model and what led to it."""
    model: OneHotLogistic
    cv: list[tuple[float, float]]
    evaluation: DataFrame


def evaluate(model: OneHotLogistic, weighted: DataFrame) -> DataFrame:
    """n_rows and F1 of class 1 for each ``split`` of weighted rows."""
    f1 = binary_f1(model.predict(weighted), LABEL, weight_col=WEIGHT, group=["split"])
    sizes = weighted.groupBy("split").agg(F.sum(WEIGHT).cast("bigint").alias("n_rows"))
    return sizes.join(f1, "split").select("split", "n_rows", "f1")


def train_and_evaluate(training: DataFrame, cs: list[float] = C_GRID, by_obligation: bool = False) -> Trained:
    """Split, search the strength by cross-validation, refit on the train
    split and report n_rows and F1 of class 1 on train and test.

    By default payment rows are split, so one obligation's rows fall on both
    sides.  ``by_obligation`` splits and folds whole obligations (IDs)
    instead, stratified by their label, so no test obligation is seen in
    fitting and test F1 measures scoring of unseen obligations.
    """
    # IDs are nearly all different and long, so they are stored only if they are drawn.
    drawn = training if by_obligation else training.drop(ID)
    weighted = materialize(collapsed_rows(assign(drawn, by_obligation), ["split", "fold"]))
    train = weighted.where(F.col("split") == "train")
    cv = search(train, cs)
    model = fit(train, best_strength(cv))
    evaluation = evaluate(model, weighted).checkpoint()
    weighted.unpersist()
    return Trained(model, cv, evaluation)
