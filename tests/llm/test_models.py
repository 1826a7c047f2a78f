"""Fitted models on held-out documents.  All texts and labels are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from obligo.llm import mixing, quality, toxicity
from tests.llm.conftest import prose

INSULTS = ["grobnik", "lumpazor", "schmoofel", "kretzling"]


@pytest.fixture(scope="module")
def rude(spark):
    """600 documents, every third with invented insults in different forms."""
    pick = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(1000 + i, pick.randint(5, 120)).split()
        if i % 3 == 0:
            for _ in range(pick.randint(1, 6)):
                words.insert(pick.randrange(len(words)), pick.choice(INSULTS) + pick.choice(["", "s", "!", "en,"]))
        rows.append((i, " ".join(words), "en", f"s{i % 4}"))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").cache()


def test_severity_on_held_out_documents(spark, rude):
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 600, 2)], "doc_id long, toxic int")
    model = toxicity.train(rude, labels)
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in toxicity.score_severity(rude, model).collect()}
    held = range(1, 600, 2)
    assert np.mean([found[i].toxic == (i % 3 == 0) for i in held]) > 0.98
    texts = pa.array(["calm words", "a grobnik", "grobnik lumpazor schmoofel kretzling grobnik lumpazor", None])
    severity = model.chances(texts).sum(axis=1)
    assert severity[3] <= severity[0] < 0.5 < severity[1] < severity[2]
    kept = toxicity.drop_toxic(rude, model)
    assert kept.columns == rude.columns and kept.count() == sum(not r.toxic for r in found.values())


def test_ordinal_gradient_matches_differences():
    rng = np.random.default_rng(2)
    x = rng.random((300, 3))
    grades = np.clip((x @ [3, -1, 0] + rng.logistic(size=300) * 0.3).round().astype(int), 0, 3)
    rows, terms = np.nonzero(x)
    weights, thresholds = toxicity.fit_ordinal(toxicity.Counts(rows, terms, x[rows, terms], 300), grades, 3, 2000, 0)

    def loss(w, t):
        edges = np.r_[np.inf, -t, -np.inf]
        s = x @ w
        return -np.log(toxicity.logistic(s + edges[grades]) - toxicity.logistic(s + edges[grades + 1])).mean()

    best = loss(weights, thresholds)
    for i in range(3):
        for step in (-0.3, 0.3):
            moved = np.eye(3)[i] * step
            assert loss(weights + moved, thresholds) > best - 1e-4
            assert loss(weights, thresholds + moved * 0.1) > best - 1e-4


def test_copies_of_a_text_take_the_greatest_label(spark):
    """Texts that only open alike are no copies, and the documents may have a column ``label``."""
    opening = prose(9, 80)
    rows = [(i, f"{opening} {prose(100 + i // 2, 5)}", "x") for i in range(20)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = toxicity.labelled_sample(docs, labels, "toxic", 100, "doc_id", "text").collect()
    assert len(found) == 10 and {r.label for r in found} == {1}
    assert toxicity.score_severity(docs, toxicity.train(docs, labels)).count() == 20


def test_labels_of_one_kind_teach_nothing(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 0, 1), (None, 1, 0)], "doc_id long, toxic int, quality int")
    model = toxicity.train(odd_docs, labels)
    scored = toxicity.score_severity(odd_docs, model)
    assert scored.where("toxic").count() == 0 and scored.count() == odd_docs.count()
    assert toxicity.score_severity(no_docs, toxicity.train(no_docs, labels)).count() == 0
    assert quality.train(odd_docs, quality.describe(odd_docs), labels) is None
    assert quality.score_quality(quality.describe(odd_docs), None).where("keep").count() == odd_docs.count()
    assert quality.score_quality(quality.describe(no_docs), quality.train(no_docs, quality.describe(no_docs), labels)).count() == 0


def test_repetition_counts_wherever_it_stands():
    start = prose(31, 1500)
    texts = [start + " " + prose(32, 1500), start + " again" * 1500]
    view = quality.page_view(pa.record_batch({"text": texts, "source": ["a", "a"], "lang": ["en", "en"]}))
    varied, repetitive = view[:, quality.LAYOUT_SIZE - 1]
    assert len(start) > 4096 and repetitive < 0.8 * varied


def test_co_training_learns_from_few_labels(spark):
    pick = random.Random(8)
    rows, good = [], {}
    for i in range(900):
        words = prose(3000 + i, pick.randint(40, 160)).split()
        good[i] = i % 3 != 0
        if not good[i]:
            words = [w.upper() + "!!" for w in words] if i % 2 else [w for w in words[:9] for _ in range(12)]
        rows.append((i, " ".join(words), "en", f"s{i % 4}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(0, 900, 7)], "doc_id long, quality int")
    described = quality.describe(docs).cache()
    found = quality.score_quality(described, quality.train(docs, described, labels)).collect()
    for column in ("quality", "by_content", "by_page"):
        assert np.mean([(r[column] >= 0.5) == good[r.doc_id] for r in found if r.doc_id % 7]) > 0.95


def test_raking_reaches_every_margin():
    rng = np.random.default_rng(1)
    counts = rng.random((3, 4, 5)) * (rng.random((3, 4, 5)) > 0.2)
    targets = [np.array([0.5, 0.3, 0.2]), np.full(4, 0.25), np.array([0.1, 0.2, 0.3, 0.2, 0.2])]
    a, b, c = mixing.rake(np.nonzero(counts), counts[counts > 0], targets)
    mixed = counts * a[:, None, None] * b[:, None] * c
    for axis, target in enumerate(targets):
        have = mixed.sum(axis=tuple({0, 1, 2} - {axis}))
        np.testing.assert_allclose(have / have.sum(), target, atol=1e-6)


def test_mixture_reaches_given_shares_and_both_paths_agree(spark):
    sources = ["big"] * 700 + ["small"] * 200 + ["rest"] * 100
    docs = spark.createDataFrame([(i, prose(5000 + i, 60), "en" if i % 4 else "fr", s) for i, s in enumerate(sources)],
                                 "doc_id long, text string, lang string, source string")
    described = mixing.describe(docs).cache()
    topics = mixing.fit_topics(described)
    profiled = mixing.profile(described, topics).cache()
    mixture = mixing.plan_mixture(profiled, sources={"big": 0.4, "small": 0.4})
    rows = mixing.sample_profile(profiled, mixture).collect()
    expected = {}
    for r in rows:
        expected[r.source] = expected.get(r.source, 0) + r.tokens * r.chance
    total = sum(expected.values())
    assert abs(expected["big"] / total - 0.4) < 1e-3 and abs(expected["rest"] / total - 0.2) < 1e-3
    assert 0 < max(r.chance for r in rows) <= 1
    kept = mixing.mix_documents(docs, topics, mixture)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.sampled)


def test_many_small_sources_are_raised_above_a_large_one(spark):
    rows = [(i, "hot" if i % 3 == 0 else f"small{i % 3000}", "en", 0, 10, 0.5) for i in range(6000)]
    profiled = spark.createDataFrame(rows, "doc_id long, source string, lang string, topic int, tokens long, draw double")
    found = mixing.sample_profile(profiled, mixing.plan_mixture(profiled, evenness=0.8)).collect()
    chances = {r.source: r.chance for r in found}
    small = [c for source, c in chances.items() if source != "hot"]
    assert len(small) == 2000 and min(small) > 0.999
    assert abs(chances["hot"] - 1000 ** -0.2) < 1e-6          # 1,000 times the tokens of a small source


def test_topics_follow_the_words_and_not_the_language(spark):
    """Two invented subjects in two languages, which share no words."""
    words = {(lang, topic): prose(70 + 2 * lang + topic, 60).split() for lang in (0, 1) for topic in (0, 1)}
    pick = random.Random(3)
    rows = [(i, " ".join(pick.choices(words[i % 2, i // 2 % 2], k=80)), f"l{i % 2}", "a") for i in range(800)]
    described = mixing.describe(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).cache()
    found = mixing.profile(described, mixing.fit_topics(described, 4)).collect()
    subjects = {}
    for r in found:
        subjects.setdefault((r.lang, r.topic), set()).add(r.doc_id // 2 % 2)
    assert all(len(s) == 1 for s in subjects.values())
    assert len({topic for _, topic in subjects}) > 1


def test_mixture_of_odd_documents(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        described = mixing.describe(docs)
        profiled = mixing.profile(described, mixing.fit_topics(described))
        found = mixing.sample_profile(profiled, mixing.plan_mixture(profiled))
        assert found.count() == docs.count()
