"""Secrets in texts: fixed patterns plus a battery of randomness tests.

The patterns give assignments of passwords and tokens, cloud access keys and
long hexadecimal strings.  Other keys have no such frame; what sets them apart
is that their characters look drawn at random.  Each unframed string of 16 or
more key characters with a letter and a digit is tested, in the narrowest
encoding that fits it, for an even use of the alphabet (chi-squared), for the
number of runs above and below the middle of the alphabet, and for serial
correlation.

How random ordinary writing can look is read from the same documents: the
battery also tests decoys, stretches of writing from every document, whether
it holds a key-like string or not.  A string's p-value is the share of decoys
of its encoding and length band that look at least as random.  Per length band
the Benjamini-Hochberg rule then bounds the share of false discoveries, so a
few very random strings are found as surely as many.
"""

from __future__ import annotations

import math
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import text_slices

KINDS = ("assign", "access", "hex")
ADDED_KIND = "random"
#: Share of ordinary strings allowed among those that are kept.
FALSE_DISCOVERIES = 0.01
#: Decoys of each encoding and length band from one document.
DECOYS = 4

ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# A match takes a whole run, so one that is too short leaves nothing behind.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+")

#: Encodings from narrow to wide, each with its alphabet in order of value.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
}
RANKS = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
#: Tables that turn the bytes of an alphabet into ranks, and the bytes outside it.
TO_RANKS = {name: (bytes(ranks.get(chr(i), 0) for i in range(256)), bytes(i for i in range(256) if chr(i) not in ranks))
            for name, ranks in RANKS.items()}
#: Shortest string of each length band; longer writing looks less random.
BANDS = {4: 16, 5: 32, 6: 64}
#: Scores are kept as steps of half a power of ten; a random string rarely leaves the top ones.
STEPS = 24

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
TESTED = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()),
                    ("band", pa.int32()), ("step", pa.int32()), ("framed", pa.bool_())])
SCHEMA = ("base array<struct<kind:string,start:int,end:int>>, tested array<struct<start:int,end:int,"
          "encoding:string,band:int,step:int,framed:boolean>>, decoys array<int>")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, by start, then kind."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def encoding_of(string: str) -> str | None:
    """The narrowest encoding whose alphabet holds every character."""
    used = set(string)
    return next((name for name, ranks in RANKS.items() if used <= ranks.keys()), None)


erfc = np.vectorize(math.erfc, otypes=[float])


def two_sided(z: np.ndarray) -> np.ndarray:
    return erfc(np.abs(z) / math.sqrt(2))


def randomness(string: str, encoding: str) -> float:
    """Smallest p-value of the battery, corrected for the number of tests.

    Near 1 for characters drawn evenly and independently, near 0 for writing.
    """
    ranks = np.array([[RANKS[encoding][c] for c in string]], np.int64)
    return float(battery(ranks, len(ALPHABETS[encoding]))[0])


def battery(x: np.ndarray, size: int) -> np.ndarray:
    """``randomness`` of strings of equal length, one a row, as ranks in an alphabet of ``size``."""
    rows, n = x.shape
    if n < 2:
        return np.zeros(rows)
    counts = np.bincount((np.arange(rows)[:, None] * size + x).ravel(), minlength=rows * size).reshape(rows, size)
    chi = ((counts - n / size) ** 2).sum(axis=1) * size / n
    freedom = size - 1
    # Wilson and Hilferty: the cube root of a chi-squared variable is nearly normal.
    z = ((chi / freedom) ** (1 / 3) - (1 - 2 / (9 * freedom))) / math.sqrt(2 / (9 * freedom))
    uniform = 0.5 * erfc(z / math.sqrt(2))
    high = x >= size / 2
    a = high.sum(axis=1)
    mean = 1 + 2 * a * (n - a) / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    changes = (high[:, 1:] != high[:, :-1]).sum(axis=1)
    runs = np.where(spread > 0, two_sided((1 + changes - mean) / np.sqrt(np.where(spread > 0, spread, 1))), 1.0)
    runs = np.where((a == 0) | (a == n), 2 * 0.5 ** n, runs)
    y = x - x.mean(axis=1, keepdims=True)
    power = (y * y).sum(axis=1)
    serial = two_sided((y[:, 1:] * y[:, :-1]).sum(axis=1) / np.where(power > 0, power, 1) * math.sqrt(n))
    return np.minimum(1.0, 3 * np.minimum(np.minimum(uniform, runs), np.where(power > 0, serial, 0.0)))


def step_of(score: float) -> int:
    """Score on a scale of 0 (ordinary) to ``STEPS`` (random)."""
    return max(0, STEPS + math.ceil(2 * math.log10(score) - 1e-9)) if score > 0 else 0


def decoy_steps(texts: list[bytes]) -> list[list[int]]:
    """Steps of the decoys of each text, as ``(encoding number * 8 + band) * 32 + step``.

    Decoys start at places that follow from a checksum of the text.
    """
    found: list[list[int]] = [[] for _ in texts]
    seeds = [zlib.crc32(text) for text in texts]
    for number, (name, (table, others)) in enumerate(TO_RANKS.items()):
        kept = [text.translate(table, others) for text in texts]
        for band, length in BANDS.items():
            owners = [i for i, ranks in enumerate(kept) if len(ranks) >= length for _ in range(DECOYS)]
            if not owners:
                continue
            parts = []
            for at, i in enumerate(owners):
                start = seeds[i] * (2 * (at % DECOYS) + 1) % 4294967291 % (len(kept[i]) - length + 1)
                parts.append(kept[i][start:start + length])
            x = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, length).astype(np.int64)
            for i, score in zip(owners, battery(x, len(ALPHABETS[name])).tolist(), strict=True):
                found[i].append((number * 8 + band) * 32 + step_of(score))
    return found


def writing_of(text: str, tested: list[dict]) -> bytes:
    """The text without its key-like strings."""
    ends = [0, *(t["end"] for t in tested)]
    starts = [*(t["start"] for t in tested), len(text)]
    return " ".join(text[a:b] for a, b in zip(ends, starts, strict=True)).encode("utf-8", "surrogatepass")


def tested_strings(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Battery results of the key-like strings of a text."""
    found = []
    for m in STRING.finditer(text):
        string = m[0]
        if string.isalpha() or not any(c.isalpha() for c in string):
            continue
        if not any(c.isdigit() for c in string):
            continue
        encoding = encoding_of(string)
        found.append({
            "start": m.start(), "end": m.end(), "encoding": encoding,
            "band": min(6, int(math.log2(len(string)))), "step": step_of(randomness(string, encoding)),
            "framed": any(a < m.end() and m.start() < b for a, _, b in spans)})
    return found


def scan(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pattern spans and tested strings of each whole text."""
    def work(batches):
        for batch in text_slices(batches, "text"):
            base, tested = [], []
            texts = batch.column("text").to_pylist()
            for text in texts:
                spans = pattern_spans(text) if text else []
                base.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
                tested.append(tested_strings(text, spans) if text else [])
            decoys = decoy_steps([writing_of(text or "", t) for text, t in zip(texts, tested, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(base, pa.list_(SPAN)), pa.array(tested, pa.list_(TESTED)),
                 pa.array(decoys, pa.list_(pa.int32()))], ["doc_id", "base", "tested", "decoys"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, {SCHEMA}")


def thresholds(scanned: DataFrame, level: float) -> dict[tuple[str, int], int]:
    """Lowest step to keep per encoding and length band, from all documents (Benjamini-Hochberg).

    Without an entry nothing is added there.  The tallies have at most
    4 encodings x 3 bands x ``STEPS + 1`` rows.
    """
    decoys = np.zeros((len(ALPHABETS) * 8, 32))
    for r in scanned.select(F.explode("decoys").alias("at")).groupBy("at").count().collect():
        decoys[divmod(r["at"], 32)] = r["count"]
    above = decoys[:, ::-1].cumsum(axis=1)[:, ::-1]
    chance = (above + 1) / (above[:, :1] + 1)
    strings = scanned.select(F.explode("tested").alias("t")).where(~F.col("t.framed"))
    numbers = {name: i for i, name in enumerate(ALPHABETS)}
    bands: dict[int, list[tuple[float, int, str, int]]] = {}
    for r in strings.groupBy("t.encoding", "t.band", "t.step").count().collect():
        p = float(chance[numbers[r.encoding] * 8 + r.band, r.step])
        bands.setdefault(r.band, []).append((p, r["count"], r.encoding, r.step))
    found: dict[tuple[str, int], int] = {}
    for band, tally in bands.items():
        tally.sort()
        ranks = np.cumsum([count for _, count, _, _ in tally])
        good = [i for i, (p, *_) in enumerate(tally) if p <= level * ranks[i] / ranks[-1]]
        for _, _, encoding, step in tally[:good[-1] + 1] if good else []:
            found[encoding, band] = min(step, found.get((encoding, band), STEPS))
    return found


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in each whole text: ``doc_id`` and two lists of spans.

    ``base`` has those of the fixed patterns by start, then kind; ``added``
    the random-looking strings that touch none of them.  Positions count code
    points, ends are exclusive.  There is one row per input row; null and
    empty texts have empty lists.
    """
    scanned = scan(docs, id_column, text_column).checkpoint()
    lowest = thresholds(scanned, false_discoveries)
    keep = F.lit(False)

    def is_secret(t):
        found = keep
        for (encoding, band), step in sorted(lowest.items()):
            found = found | ((t.encoding == encoding) & (t.band == band) & (t.step >= step))
        return found & ~t.framed

    added = F.transform(F.filter("tested", is_secret),
                        lambda t: F.struct(F.lit(ADDED_KIND).alias("kind"), t.start.alias("start"),
                                           t.end.alias("end")))
    return scanned.select("doc_id", "base", added.alias("added"))
