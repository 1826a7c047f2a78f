"""Edge cases of the generic operators and column rules, on rows built here."""

import math

from pyspark.sql import functions as F

from obligo.functions import columns as C
from obligo.operators import clean, history, joins, profile


def test_cadence_rules(spark):
    cases = [([20230131, 20230228, 20230331], "1"), ([20231231, 20240101], "1"),
             ([20230131, 20230430, 20230731], "3"), ([20230131, 20230228, 20230430], "Variable"),
             ([20230131], None), ([20230115, 20230131], "0"),
             ([20230115, 20230131, 20230228], "Variable"), ([20221231, 20230131], "1")]
    df = spark.createDataFrame([(i, d) for i, (d, _) in enumerate(cases)], "k int, d array<int>")
    got = {r.k: r.c for r in df.select("k", history.cadence(F.array_sort("d")).alias("c")).collect()}
    assert got == {i: want for i, (_, want) in enumerate(cases)}


def test_inactive_rows_keep_missing_values(spark):
    rows = [(0.0, 0.0), (0.0, 5.0), (5.0, 0.0), (None, 0.0), (None, None), (float("nan"), 0.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    kept = clean.drop_all_zero(df, ["a", "b"]).collect()
    assert len(kept) == 5 and (0.0, 0.0) not in [tuple(r) for r in kept]


def test_latest_per_key_prefers_date_then_lowest_seq(spark):
    rows = [(1, 20231130, 5), (1, 20231201, 7), (1, 20231201, 6), (2, None, 1), (2, 20220101, 2)]
    df = spark.createDataFrame(rows, "k int, d int, src_seq long")
    got = {r.k: r.src_seq for r in history.latest_per_key(df, ["k"], ["d"]).collect()}
    assert got == {1: 6, 2: 2}
    first = {r.k: r.src_seq for r in history.first_per_key(df, ["k"]).collect()}
    assert first == {1: 5, 2: 1}


def test_load_date_order_compares_parts(spark):
    rows = [(1, 2023, 11, 30, 1), (1, 2023, 12, 1, 2), (1, 2022, 12, 31, 3)]
    df = spark.createDataFrame(rows, "k int, year int, month int, day int, src_seq long")
    got = history.latest_per_key(df, ["k"], ["year", "month", "day"]).first()
    assert (got.year, got.month, got.day) == (2023, 12, 1)


def test_feature_rules(spark):
    bands = [0.0, 0.4, 0.41, 0.7, 0.71, 1.0, -0.01, 1.01, None, float("nan"), -1.0]
    df = spark.createDataFrame([(p,) for p in bands], "p double")
    got = [r.b for r in df.select(C.probability_band("p").alias("b")).collect()]
    assert got == ["Baja", "Baja", "Media", "Media", "Alta", "Alta", None, None, None, None, None]
    pct = spark.createDataFrame([(99.9,), (100.0,), (100.1,), (None,), (float("nan"),)], "x double")
    assert [r.c for r in pct.select(C.payment_class("x").alias("c")).collect()] == \
        ["PAGO_MENOS", "IGUAL", "PAGO_MAS", "PAGO_MAS", "PAGO_MAS"]
    ages = spark.createDataFrame([(17.0,), (18.0,), (40.0,), (41.0,), (None,), (0.0,), (float("nan"),)],
                                 "x double")
    assert [r.c for r in ages.select(C.age_band("x").alias("c")).collect()] == \
        ["MENOR", "ADULTO_JOVEN", "ADULTO_JOVEN", "AULTO_MAYOR", "ADULTO_JOVEN", "MENOR", "ADULTO_JOVEN"]


def test_canonical_product_is_whole_value(spark):
    names = ["Tarjetas de credito", "Tarjetas de credito oro", "Tarjeta de Crédito",
             "Tarjetas de credito ", None]
    df = spark.createDataFrame([(n,) for n in names], "p string")
    got = [r.c for r in df.select(C.canonical_product("p", C.LABELLED_PRODUCT_ALIASES).alias("c")).collect()]
    assert got == ["TARJETA DE CREDITO", "TARJETAS DE CREDITO ORO", "TARJETA DE CRÉDITO",
                   "TARJETAS DE CREDITO ", None]
    pay = [r.c for r in df.select(C.canonical_product("p", C.PAYMENT_PRODUCT_ALIASES).alias("c")).collect()]
    assert pay[2] == "TARJETA DE CREDITO"


def test_composite_id_and_run_stamp(spark):
    df = spark.createDataFrame([(12345678901, 2, -3)], "a long, b long, c long")
    assert df.select(C.composite_id("a", "b", "c").alias("i")).first().i == "12345678901#2#-3"
    assert C.run_date_stamp(2024, 1, 5) == "respuesta_corrida_2024_1_5"


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 10.0, None]], "value double")
    long = df.filter(F.col("value").isNotNull()).select(F.lit("t").alias("table_name"),
                                                         F.lit("c").alias("column_name"), "value")
    r = profile.numeric_summary(long).first()
    assert r.n == 4 and (r.q25, r.q50, r.q75) == (1.75, 2.5, 4.75)
    assert math.isclose(r.std, 4.0824829046386, rel_tol=1e-9)


def test_missing_keys_counts_distinct(spark):
    left = spark.createDataFrame([(1,), (1,), (2,), (3,)], "k int")
    right = spark.createDataFrame([(3,)], "k int")
    assert profile.missing_keys(left, right, "k").count() == 2


def test_salted_lookup_equals_plain_join(spark):
    # A made-up table where one key holds most rows, so the salted path runs.
    big = spark.range(0, 4000).select(F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 50)
                                      .alias("k"), F.col("id").alias("src_seq"))
    lookup = spark.range(0, 40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    for tasks in (8, 200):
        hot = joins.hot_keys(big, ["k"], tasks, sample_fraction=0.5, min_sampled=10)
        seven = big.where("k = 7").select(joins.key_hash(big, ["k"])).first()[0]
        assert abs(hot[seven] - 0.8 * tasks) <= 0.05 * tasks + 1
        # At 8 tasks the other keys, 2% each, fill less than a task.
        assert len(hot) == (1 if tasks == 8 else 11)
    for how in ("left", "inner", "left_semi", "left_anti"):
        salted = joins.lookup_join(big, lookup, ["k"], how, sample_fraction=0.5, min_sampled=10)
        plain = big.join(lookup, ["k"], how)
        assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def test_salted_lookup_on_two_key_columns(spark):
    # Made-up rows where the key (1, 2) holds most of the table.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 4 != 0, F.lit(1)).otherwise(F.col("id") % 9).alias("a"),
        F.when(F.col("id") % 4 != 0, F.lit(2)).otherwise(F.col("id") % 5).alias("b"),
        F.col("id").alias("src_seq"))
    lookup = spark.createDataFrame([(a, b, a * 10 + b) for a in range(10) for b in range(6)],
                                   "a long, b long, v long")
    salted = joins.lookup_joins(big, [lookup], ["a", "b"], "left", sample_fraction=0.5, min_sampled=10)
    plain = big.join(lookup, ["a", "b"], "left")
    assert sorted(salted.collect()) == sorted(plain.select(*salted.columns).collect())


def _interpolated(values, q):
    ordered = sorted(values)
    pos = (len(ordered) - 1) * q
    lo, hi = ordered[math.floor(pos)], ordered[math.ceil(pos)]
    return lo + (pos - math.floor(pos)) * (hi - lo)


def test_exact_quantiles_match_brute_force_for_any_bucket_count(spark):
    import random
    rng = random.Random(11)
    rows = []
    # Group "dup" repeats a few values on many rows, "wide" has mostly
    # distinct values, "one" a single row and "none" only missing values.
    for _ in range(400):
        rows.append(("dup", float(rng.choice([-2, 0, 0, 0, 5, 7]))))
        rows.append(("wide", rng.uniform(-1e6, 1e6)))
    rows += [("one", 3.5), ("none", None), ("none", float("nan")), ("dup", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    long = df.select(F.col("g").alias("table_name"), F.lit("v").alias("column_name"),
                     F.when(~F.isnan("v"), F.col("v")).alias("value"))
    qs = [0.25, 0.5, 0.75]
    want = {}
    for g in ("dup", "wide", "one"):
        vals = [v for gg, v in rows if gg == g and v is not None and not math.isnan(v)]
        want[g] = [_interpolated(vals, q) for q in qs]
    for buckets in (1, 3, 8, 1000):
        got = {r.table_name: [r.q25, r.q50, r.q75] for r in
               profile.exact_quantiles(long, ["table_name", "column_name"], qs,
                                       buckets=buckets).collect()}
        assert set(got) == {"dup", "wide", "one"}
        for g, expected in want.items():
            assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9)
                       for a, b in zip(got[g], expected)), (buckets, g)
    summary = {r.table_name: r for r in profile.numeric_summary(long).collect()}
    assert summary["none"].n == 0 and summary["none"].q50 is None and summary["none"].mean is None
    assert summary["dup"].n == 400 and summary["one"].std is None
