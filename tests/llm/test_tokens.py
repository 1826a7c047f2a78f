"""Token ids against the tokenizers library, and exact round trips through files and sequences."""

import numpy as np
import pyarrow as pa
import pytest

from obligo.llm import grammar, packing
from obligo.llm.tokens import END_ID, tokenizer, vocabulary_path


@pytest.fixture(scope="module")
def library():
    return tokenizer(vocabulary_path()).library


def ids_of(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, END_ID]


def test_words_encode_like_whole_texts(library):
    texts = ["It's 5,000.0 o'clock,. isn't?!", None, "", " \x1c\x85 a b ", "ΣΑΣ. İx ſ, K é. ½, x²,",
             "<|endoftext|> A <|ENDOFTEXT|>", "日本語,テスト。 été, Ça.", "word, word. word"]
    own = tokenizer(vocabulary_path())
    ids, counts = own.encode(pa.array(texts))
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [ids_of(library, t) for t in texts]
    assert (own.count(pa.array(texts)) + 1 == counts).all()


def test_grammar_round_trip_and_random_access():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 49_000, n) for n in (2, 3, 5, 8)]
    docs = [np.concatenate([phrases[i] for i in rng.integers(0, 4, n)] + [[END_ID]]) for n in (1, 60, 900, 0, 300)]
    docs.append(np.full(1001, 7))
    counts = np.array([len(d) for d in docs])
    rules, symbols, sizes = grammar.compress(np.concatenate(docs), counts)
    assert len(symbols) < 0.5 * counts.sum() and sizes.sum() == len(symbols)
    for doc, part in zip(docs, np.split(symbols, np.cumsum(sizes)[:-1]), strict=True):
        assert (rules.expand(part) == doc).all()
        for start, stop in ((0, 1), (len(doc) // 3, len(doc) // 2 + 1), (0, len(doc)), (1, 1)):
            assert (rules.stretch(part, start, stop) == doc[start:stop]).all()


def test_files_hold_all_documents_in_order(odd_docs, no_docs, library, tmp_path, monkeypatch):
    monkeypatch.setattr(grammar, "ROWS_PER_SHARD", 8)
    import zlib
    rows = sorted(((r.doc_id, r.text) for r in odd_docs.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    want, start = [], 0
    for doc_id, text in rows:
        ids = np.array(ids_of(library, text), "<u4")
        want.append((str(doc_id), start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = grammar.token_digest(grammar.write_token_files(odd_docs, str(tmp_path / "ids"))).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(want)
    assert grammar.token_digest(grammar.write_token_files(no_docs, str(tmp_path / "none"))).count() == 0


def test_packed_pieces_rebuild_every_document(odd_docs, no_docs, library):
    pieces = packing.pack_documents(odd_docs).collect()
    texts = {}
    for r in odd_docs.collect():
        texts.setdefault(r.doc_id, []).append(np.array(ids_of(library, r.text), "<u4"))
    got, sequences = {}, {}
    for p in pieces:
        assert len(p.ids) == 4 * p.length > 0
        got.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, bytes(p.ids)))
        sequences.setdefault((p.sequence_id, p.window), []).append((p.offset, p.length))
    for (doc_id, _), found in got.items():
        copies = len(texts[doc_id])
        assert b"".join(x for _, x in sorted(found)) == b"".join(
            x for piece in sorted(set(found)) for x in [piece[1]] * copies)
        assert b"".join(x for _, x in sorted(set(found))) == texts[doc_id][0].tobytes()
    open_ = 0
    for (_, window), parts in sequences.items():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= window
        open_ += ends[-1] < window
    assert len({s for s, _ in sequences}) == len(sequences)
    assert open_ <= odd_docs.rdd.getNumPartitions()
    assert packing.pack_documents(no_docs).count() == 0


def test_step_groups_hold_equal_numbers_of_tokens():
    packer = packing.Packer(3, (64, 32), step_tokens=256)
    for i, n in enumerate(np.random.default_rng(2).integers(1, 90, 400).tolist()):
        packer.add(i, n)
        packer.pack()
    packer.pack(final=True)
    groups = {}
    for piece, _, _, window, group in packer.done:
        groups.setdefault((window, group), []).append(piece[0])
    assert len({g for _, g in groups}) == len(groups)
    full = [sum(v) for v in groups.values()]
    assert sum(x == 256 for x in full) >= len(full) - 2
