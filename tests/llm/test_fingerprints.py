"""Closed syncmer fingerprints: the definition, context freedom and document order."""

import hashlib

import numpy as np

from obligo.llm import syncmers
from tests.llm.conftest import prose


def test_closed_syncmers_follow_the_definition():
    data = prose(9, 80).encode()
    k, s = syncmers.K, syncmers.S
    inner = syncmers.window_hashes(np.frombuffer(data, np.uint8), s).tolist()
    want = [i for i in range(len(data) - k + 1)
            if min(inner[i:i + k - s + 1]) in (inner[i], inner[i + k - s])]
    positions, hashes = syncmers.closed_syncmers(data)
    assert positions.tolist() == want
    by_text = {}
    for p, h in zip(positions.tolist(), hashes.tolist(), strict=True):
        assert by_text.setdefault(data[p:p + k], h) == h
    assert len(set(by_text.values())) == len(by_text)


def test_anchors_do_not_depend_on_what_surrounds_a_passage():
    passage = prose(10, 60).encode()
    alone = set(syncmers.closed_syncmers(passage)[1].tolist())
    inside = set(syncmers.closed_syncmers(prose(11, 50).encode() + passage + prose(12, 9).encode())[1].tolist())
    assert alone <= inside


def test_stretches_give_the_same_anchors_as_one_piece(monkeypatch):
    data = prose(13, 2000).encode()
    whole = syncmers.closed_syncmers(data)
    monkeypatch.setattr(syncmers, "STRETCH", 777)
    pieces = syncmers.closed_syncmers(data)
    assert (whole[0] == pieces[0]).all() and (whole[1] == pieces[1]).all()


def test_likeness_follows_the_shared_text():
    a, b = prose(14, 900), prose(15, 900)
    of = syncmers.anchors
    assert syncmers.likeness(of(a), of(a)) == 1 and syncmers.likeness(of(a), of(b)) < 0.1
    assert 0.5 < syncmers.likeness(of(a), of(syncmers.edited(a, b))) < 0.95
    assert syncmers.likeness(of(""), of("")) == 1 and syncmers.likeness(of(""), of(a)) == 0


def test_a_passage_shared_by_long_texts_is_found_in_both():
    passage = prose(16, 50)
    texts = [f"{prose(17, 4000)} {passage} {prose(18, 900)}", f"{prose(19, 300)} {passage} {prose(20, 5000)}"]
    inner = set(syncmers.anchors(passage).hashes.tolist())
    assert len(inner) > 20
    for text in texts:
        found = syncmers.from_text(syncmers.as_text(syncmers.anchors(text)))
        start = text.index(passage)
        inside = (found.positions >= start) & (found.positions <= start + len(passage) - syncmers.K)
        assert set(found.hashes[inside].tolist()) == inner


def test_stored_fingerprints_keep_every_anchor():
    for text in ("", "short", "a" * 3000, "ab" * 99, prose(21, 3000), "日本語 \U0001f600 " * 40):
        found = syncmers.anchors(text)
        again = syncmers.from_text(syncmers.as_text(found))
        assert (again.positions == found.positions).all() and (again.hashes == found.hashes).all()
        assert len(text.encode()) < syncmers.K or (found.positions == syncmers.closed_syncmers(text.encode())[0]).all()


def test_moved_text_counts_only_as_far_as_it_keeps_its_order():
    a, b = prose(22, 600), prose(23, 300)
    same = syncmers.likeness(syncmers.anchors(a + b), syncmers.anchors(b + a))
    assert abs(same - len(a) / len(a + b)) < 0.03


def test_every_document_meets_its_successor(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(syncmers, "ROWS_PER_BUCKET", 8)
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for i, (doc_id, text) in enumerate(rows):
        cut, following = len(text) // 4, rows[(i + 1) % len(rows)][1]
        changed = text[:len(text) - cut] + following[:cut]
        want.append((str(doc_id), len(text), hashlib.sha256(changed.encode()).hexdigest()))
    found = syncmers.fingerprint_documents(odd_docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in found) == sorted(want)
    assert syncmers.fingerprint_documents(no_docs).count() == 0


def test_no_row_is_lost_if_the_smallest_id_repeats(spark):
    docs = spark.createDataFrame([(max(0, i - 250), prose(i, 12)) for i in range(400)], "doc_id long, text string")
    found = syncmers.fingerprint_documents(docs)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(max(0, i - 250) for i in range(400))
