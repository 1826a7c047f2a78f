import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, fingerprint string"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    parts = ["ter", "an", "lo", "mi", "sha", "en", "do", "ri", "vel", "tu"]
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(words)) if words else ""


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented documents: null and empty texts, copies, repeated rows and ids, a very long text,
    null columns, and columns named like the operators' own."""
    rows = [(1, None, "en", "a"), (2, "", None, "a"), (3, " \n\t ", "en", None), (4, prose(1, 300), "en", "a"),
            (5, prose(1, 300), "en", "a"), (6, prose(2, 40), "fr", "b"), (6, prose(2, 40), "fr", "b"),
            (7, prose(3, 60_000), "en", "a"), (8, "Ça va été 日本語 \U0001f600 <|endoftext|> x", "fr", "b"),
            (None, prose(4, 25), "en", "b"), (9, "a" * 70_000, "en", "b")]
    rows += [(20 + i, prose(50 + i, 30), "en", "ab"[i % 2]) for i in range(40)]
    return spark.createDataFrame([(*r, len(r[1] or ""), "x", "y") for r in rows], SCHEMA).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
