"""Document fingerprints from closed syncmers.

A k-mer (k successive bytes) is a closed syncmer if the least of the s-mers
inside it is the first or the last one.  That depends on the k-mer alone, so
the same passage gives the same anchors in any surroundings, and an edit
disturbs only the anchors that touch it.

A fingerprint holds every anchor of the text with its position, so a passage
that two long texts share can be found and placed in both.  Two fingerprints
are compared by position as well: a shared anchor counts only if it keeps its
place in the order.  Repeats of a k-mer are paired one by one, so repetitive
text weighs by its length.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import bucket_of, bucket_starts, text_slices

K, S = 15, 6
ROWS_PER_BUCKET = 20_000
#: Bytes hashed at a time; longer texts go through in overlapping stretches.
STRETCH = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """A hash of every window of ``width`` bytes, by doubling shorter windows."""
    have, parts = 1, {1: data.astype(np.uint64) + np.uint64(1)}
    while 2 * have <= width:
        half = parts[have]
        parts[2 * have] = half[:-have] * np.uint64(0x9E3779B97F4A7C15) + (half[have:] ^ (half[have:] >> np.uint64(29)))
        have *= 2
    out, at = None, 0
    for size in sorted(parts, reverse=True):
        if width & size:
            piece = parts[size][at:len(data) - width + at + 1]
            out = piece if out is None else out * np.uint64(0xD6E8FEB86659FD93) + piece
            at += size
    return mixed(out)


def closed_syncmers(data: bytes, k: int = K, s: int = S) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the closed syncmers of a text, in order; ``2s <= k <= 3s``."""
    positions, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for start in range(0, max(len(data) - k + 1, 0), STRETCH):
        part = np.frombuffer(data, np.uint8, min(STRETCH + k - 1, len(data) - start), start)
        inner = window_hashes(part, s)
        span = k - s + 1
        least, have = inner, 1
        while have < span:
            step = min(have, span - have)
            least = np.minimum(least[:-step], least[step:])
            have += step
        at = np.flatnonzero((inner[:len(least)] == least) | (inner[span - 1:] == least))
        positions.append(at + start)
        # Three s-mers cover a k-mer, so their hashes stand for all its bytes.
        whole = inner[at] * np.uint64(0x9E3779B97F4A7C15) + inner[at + s] * np.uint64(0xD6E8FEB86659FD93)
        hashes.append(mixed(whole + inner[at + k - s]))
    return np.concatenate(positions), np.concatenate(hashes)


#: A stored anchor: bytes from the anchor before (at most ``K - S``), and the hash.
STORED = np.dtype([("gap", "u1"), ("hash", ">u4")])


@dataclass
class Anchors:
    """All anchors of a text: byte positions and hashes, in the order of the text."""

    positions: np.ndarray
    hashes: np.ndarray

    def __len__(self) -> int:
        return len(self.hashes)

    @cached_property
    def numbered(self) -> tuple[np.ndarray, np.ndarray]:
        """Ascending keys of hash and number of the repeat, and each key's place in the text."""
        order = np.argsort(self.hashes, kind="stable")
        ordered = self.hashes[order].astype(np.uint64)
        number = np.arange(len(order))
        new = np.r_[True, ordered[1:] != ordered[:-1]][:len(order)]
        repeat = number - np.maximum.accumulate(np.where(new, number, 0))
        return ordered << np.uint64(32) | repeat.astype(np.uint64), order


def anchors(text: str) -> Anchors:
    """All anchors of a text.

    A text too short for a k-mer has one anchor, its own hash; an empty text none.
    """
    data = text.encode("utf-8", "surrogatepass")
    positions, hashes = closed_syncmers(data)
    if data and not len(hashes):
        whole = hashlib.blake2b(data, digest_size=4).digest()
        return Anchors(np.zeros(1, np.int64), np.frombuffer(whole, ">u4").astype(np.uint32))
    return Anchors(positions, (hashes >> np.uint64(32)).astype(np.uint32))


def as_text(found: Anchors) -> str:
    """Fingerprint as base64 text of ``STORED`` records."""
    records = np.empty(len(found), STORED)
    records["gap"] = np.diff(found.positions, prepend=0)
    records["hash"] = found.hashes
    return base64.b64encode(records.tobytes()).decode("ascii")


def from_text(fingerprint: str) -> Anchors:
    """The anchors that a fingerprint was made from."""
    records = np.frombuffer(base64.b64decode(fingerprint), STORED)
    return Anchors(np.cumsum(records["gap"], dtype=np.int64), records["hash"].astype(np.uint32))


def longest_rise(places: np.ndarray) -> int:
    """Length of the longest ascending subsequence of distinct numbers."""
    if (places[1:] > places[:-1]).all():
        return len(places)
    ends: list[int] = []          # least last number of a rise of each length
    for place in places.tolist():
        if not ends or place > ends[-1]:
            ends.append(place)
        else:
            ends[bisect_left(ends, place)] = place
    return len(ends)


def likeness(a: Anchors, b: Anchors) -> float:
    """Share of the average of two texts that is common and in the same order, 0 to 1.

    Two empty texts give 1.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    (keys, places), (others, other_places) = a.numbered, b.numbered
    at = np.minimum(np.searchsorted(others, keys), len(others) - 1)
    shared = others[at] == keys
    partner = np.full(len(a), -1)
    partner[places[shared]] = other_places[at[shared]]
    return 2 * longest_rise(partner[partner >= 0]) / (len(a) + len(b))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the following text."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


SCHEMA = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def fingerprint_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of their edited forms, compared.

    A document's edited form has its last quarter replaced by the start of the
    next document's text; documents are in ascending order of id, then text,
    and the first follows the last.  Returns one row per input row:
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``.  ``from_text`` reads the fingerprints.  Null texts
    count as empty; null ids come first.

    The ids are cut into ordered buckets, each sorted in one task.  The first
    documents of a bucket also go to the end of the bucket before, so every
    document meets its successor without a global window.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    starts = bucket_starts(source, "doc_id", ROWS_PER_BUCKET)
    first = source.agg(F.min("doc_id"), F.count(F.lit(1)) - F.count("doc_id")).first()
    # A bucket that begins with the smallest id would leave an empty one before it.
    starts = [mark for mark in starts if mark > first[0]]
    buckets = len(starts) + 1
    opening = F.col("doc_id").isin(starts) if starts else F.lit(False)
    opening = opening | (F.col("doc_id").isNull() if first[1] else F.col("doc_id") == F.lit(first[0]))
    own = bucket_of("doc_id", starts)
    copies = F.when(opening, F.array(own, F.pmod(own - 1 + F.lit(buckets), F.lit(buckets)) - buckets)
                    ).otherwise(F.array(own))
    dealt = (source.select("doc_id", "text", F.explode(copies).alias("bucket"))
             .withColumn("tail", F.col("bucket") < 0)
             .withColumn("bucket", F.pmod("bucket", F.lit(buckets)))
             .repartitionById(buckets, F.col("bucket").cast("int"))
             .sortWithinPartitions("tail", "doc_id", "text")
             .select("doc_id", "text", "tail"))

    def work(batches):
        last = None
        closed = False

        def row(current, following):
            doc_id, text, found = current
            changed = edited(text, following[1])
            new = anchors(changed)
            return (doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                    as_text(found), as_text(new), likeness(found, new), likeness(found, following[2]))

        for batch in text_slices(batches, "text"):
            rows = []
            for doc_id, text, tail in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if closed:
                    break
                current = (doc_id, text, anchors(text))
                if last:
                    rows.append(row(last, current))
                closed, last = tail, current
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    kind = source.schema["doc_id"].dataType
    names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
    types = [pa.int64() if kind.simpleString() == "bigint" else None, pa.int64(), pa.string(), pa.string(),
             pa.string(), pa.float64(), pa.float64()]
    return dealt.mapInArrow(work, f"doc_id {kind.simpleString()}, {SCHEMA}")
