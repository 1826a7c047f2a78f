"""Aligned tokens against a plain walk over each text."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from obligo.llm import alignment
from obligo.llm.tokens import byte_alphabet


def plain(texts):
    """Token groups and links of each text by byte ranges, straight from both libraries."""
    import sentencepiece
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_MODEL}")
    alphabet = byte_alphabet()
    found = []
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text or "")
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        pieces = [b.id_to_piece(i) for i in ids_b]
        bytes_b = [bytes([int(p[3:5], 16)]) if len(p) == 6 and p[:3] == "<0x" else p.replace("▁", " ").encode()
                   for p in pieces]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append(None)
            continue
        groups, links, i, j, start, end_a, end_b = [], [], 0, 0, (0, 0), len(bytes_a[0]), len(bytes_b[0])
        while True:
            links.append((ids_a[i], ids_b[j]))
            both = end_a == end_b
            step_a, step_b = end_a <= end_b, end_b <= end_a
            i, j = i + step_a, j + step_b
            if both:
                groups.append(",".join(map(str, ids_a[start[0]:i])) + "|" + ",".join(map(str, ids_b[start[1]:j])))
                start = i, j
            if i == len(ids_a):
                break
            end_a += len(bytes_a[i]) if step_a else 0
            end_b += len(bytes_b[j]) if step_b else 0
        found.append((len(ids_a), len(ids_b), groups, links))
    count = Counter(link for f in found if f for link in f[3])
    most = {}
    for (_, b_id), n in count.items():
        most[b_id] = max(most.get(b_id, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (f[0], f[1], len(f[2]), len(f[3]), sum(count[x] == most[x[1]] for x in f[3]), sum(count[x] for x in f[3]),
             ";".join(f[2])) for f in found]


@pytest.mark.parametrize("portion", [alignment.PORTION_PAIRS, 300])
def test_matches_a_plain_walk(spark, odd_docs, monkeypatch, portion):
    monkeypatch.setattr(alignment, "PORTION_PAIRS", portion)
    monkeypatch.setattr(alignment, "STRETCH_TOKENS", 16)
    # Invented texts with characters that a tokenizer changes, splits into bytes or may take for its own marks.
    extra = ["<|endoftext|> <s></s> <0x41>", "▁low line", "x" + " " * 3000 + "y", "\u0000 nul", " lead  two",
             "日本\U0001f600㈱ ﬁ Ａ", "\n\n\t", "It's 1234567 o'clock\r\n"]
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(100 + i, t, "en", "a", len(t), "", "") for i, t in enumerate(extra)], odd_docs.schema)).coalesce(2)
    rows = docs.select("doc_id", "text").collect()
    expected = [(r.doc_id, *x) for r, x in zip(rows, plain([r.text for r in rows]), strict=True)]
    found = alignment.align_tokens(docs)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    hashed = {r.doc_id: r.groups for r in alignment.align_tokens(docs, hashed=True).collect()}
    assert hashed[4] == hashlib.sha256(next(x for x in expected if x[0] == 4)[-1].encode()).hexdigest()
    assert hashed[1] == hashed[2] == ""


def test_no_documents(no_docs):
    assert alignment.align_tokens(no_docs).count() == 0
