"""Personal data in texts: fixed patterns plus a skip-chain random field.

The patterns give e-mail addresses, IPv4 addresses, payment-card numbers and
international phone numbers.  They miss an entity whose spelling differs, such
as a phone number that is repeated later without its country code.  A
skip-chain conditional random field adds those: every number-like or
address-like piece of a document is a node, neighbours are linked in a chain,
and pieces with the same digits or the same address are linked across any
distance.  The links of one group run through a hub node, so a group of n
repeats costs n messages, not n squared.

Pieces without a digit or an at sign carry no evidence of these kinds; they
are fixed as ordinary text and need no node.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import hashed_sample, text_slices

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

#: Documents from which the random field learns its weights.
TRAINING_DOCUMENTS = 20_000
#: An added span needs this marginal probability of its kind.
CONFIDENCE = 0.9
#: Pieces further apart than this many characters are not linked in the chain.
CHAIN_REACH = 200
#: Log-odds that a piece found by a pattern is what the pattern says.
SETTLED = 20.0

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"
SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("base", pa.bool_())]))

SIGN = re.compile(r"[0-9@]")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match always takes a run of digits to its end, so no later match starts
# inside a run; the look-behind says so and keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"(?<![0-9])[+(]{0,2}[0-9](?:[ ().-]{0,2}[0-9])*+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        found = DOMAIN.match(text, at) if start < at else None
        free = found.end() if found else at + 1
        if found:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of the fixed patterns, by kind, then start."""
    if not SIGN.search(text):
        return []
    spans = [(0, a, b) for a, b in find_emails(text)]
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in m[0].split(".")):
            spans.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def pieces(text: str) -> list[tuple[int, int, str, list[int]]]:
    """Nodes of a text: start, end, link key ('' for none) and active features."""
    found = []
    at = text.find("@")
    reach = 0
    while at >= 0:
        # Mail standards allow 64 characters before the sign and 255 after it.
        left = re.split(r"\s", text[max(reach, at - 64):at])[-1]
        right = re.split(r"\s", text[at + 1:at + 256], maxsplit=1)[0].rstrip(".,;:!?)>\"'")
        start, end = at - len(left), at + 1 + len(right)
        features = [0, 1 if left else 2, 3 if "." in right.strip(".") else 4]
        found.append((start, end, text[start:end].casefold(), features))
        reach = end
        at = text.find("@", max(end, at + 1))
    addresses = iter(found[:])
    inside = next(addresses, None)
    for m in NUMBER.finditer(text):
        while inside and inside[1] <= m.start():
            inside = next(addresses, None)
        if inside and inside[0] < m.end():
            continue
        piece, digits = m[0], digits_of(m[0])
        n = len(digits)
        features = [5 + int(np.searchsorted((3, 6, 7, 10, 12, 15, 19), n))]
        features += [13] if piece[0] == "+" or piece[:2] == "(+" else []
        features += [14] if "(" in piece else []
        if piece.count(".") == 3 and len(piece) <= 15:
            features.append(15 if all(p.isdigit() and int(p) <= 255 for p in piece.split(".")) else 16)
        features += [17] if 16 <= n <= 19 and luhn(digits) else []
        features += [18] if "-" in piece or " " in piece else []
        before, after = text[m.start() - 1:m.start()], text[m.end():m.end() + 1]
        features += [19] if before.isalpha() or before in tuple("=/#$_\"'") else []
        features += [20] if after.isalpha() or after in tuple("%$_/") else []
        found.append((m.start(), m.end(), digits[-10:] if n >= 7 else "", features))
    found.sort()
    return found


FEATURES = 21


@dataclass
class Field:
    """Weights of the random field, all in log space."""

    node: np.ndarray      # features x labels
    chain: np.ndarray     # label x next label
    link: float           # gain when a piece has the label of its group


@dataclass
class Graph:
    """Nodes of many documents; no edge joins two documents."""

    features: np.ndarray  # nodes x features, 0/1
    left: np.ndarray      # chain edges: node and its right neighbour
    right: np.ndarray
    linked: np.ndarray    # nodes with at least one distant repeat
    group: np.ndarray     # group number of each of these


def build_graph(documents: list[list[tuple]]) -> Graph:
    """Graph of the pieces of some documents, numbered in order."""
    flat = [(d, *piece) for d, found in enumerate(documents) for piece in found]
    features = np.zeros((len(flat), FEATURES))
    for i, piece in enumerate(flat):
        features[i, piece[4]] = 1
    follows = [i for i in range(1, len(flat)) if flat[i][0] == flat[i - 1][0]
               and flat[i][1] - flat[i - 1][2] <= CHAIN_REACH]
    right = np.array(follows, int)
    groups: dict[tuple, list[int]] = {}
    for i, piece in enumerate(flat):
        if piece[3]:
            groups.setdefault((piece[0], piece[3]), []).append(i)
    repeated = [g for g in groups.values() if len(g) > 1]
    linked = np.array([i for g in repeated for i in g], int)
    group = np.repeat(np.arange(len(repeated)), [len(g) for g in repeated]).astype(int)
    return Graph(features, right - 1, right, linked, group)


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def marginals(field: Field, graph: Graph, known: np.ndarray | None = None, rounds: int = 12) -> np.ndarray:
    """Label probabilities of every node by loopy belief propagation.

    ``known`` gives the label of nodes that a pattern has settled, 0 for the others.
    """
    own = graph.features @ field.node
    if known is not None:
        settled_nodes = np.flatnonzero(known)
        own[settled_nodes, known[settled_nodes]] += SETTLED
    ahead, back, shared = np.zeros_like(own), np.zeros_like(own), np.zeros_like(own)
    same = np.where(np.eye(own.shape[1], dtype=bool), field.link, 0.0)

    def settled(message: np.ndarray) -> np.ndarray:
        return message - message.max(axis=1, keepdims=True)

    for _ in range(rounds):
        belief = own + ahead + back + shared
        to_right = settled(log_sum((belief - back)[graph.left][:, :, None] + field.chain, 1))
        to_left = settled(log_sum((belief - ahead)[graph.right][:, None, :] + field.chain, 2))
        if len(graph.linked):
            up = settled(log_sum((belief - shared)[graph.linked][:, :, None] + same, 1))
            hub = np.zeros((graph.group[-1] + 1, own.shape[1]))
            np.add.at(hub, graph.group, up)
            shared[graph.linked] = settled(log_sum((hub[graph.group] - up)[:, :, None] + same, 1))
        ahead[graph.right], back[graph.left] = to_right, to_left
    belief = own + ahead + back + shared
    return np.exp(belief - log_sum(belief, 1)[:, None])


def fit_field(graph: Graph, labels: np.ndarray, steps: int = 800, decay: float = 1e-4) -> Field:
    """Weights fitted piece by piece to labelled nodes.

    Features and chain maximise the pseudo-likelihood, in which each node is
    predicted from its features and its neighbours' labels.  The link is the
    log-odds that repeats share a label, against chance; fitted together with
    the features it would vanish wherever those suffice.  Without nodes the
    field knows nothing and labels everything evenly.
    """
    k = len(LABELS)
    field = Field(np.zeros((FEATURES, k)), np.zeros((k, k)), 0.0)
    if not len(labels):
        return field
    truth = np.eye(k)[labels]
    if len(graph.linked):
        tally = np.zeros((graph.group[-1] + 1, k))
        np.add.at(tally, graph.group, truth[graph.linked])
        others = tally[graph.group] - truth[graph.linked]
        same = (truth[graph.linked] * others / others.sum(axis=1, keepdims=True)).sum()
        field.link = max(0.0, float(np.log((k * same + 1) * (k - 1) / (k * (len(graph.linked) - same) + k - 1))))
    speed = 2.0
    for _ in range(steps):
        score = graph.features @ field.node
        np.add.at(score, graph.right, field.chain[labels[graph.left]])
        np.add.at(score, graph.left, field.chain.T[labels[graph.right]])
        wrong = truth - np.exp(score - log_sum(score, 1)[:, None])
        chain = np.zeros((k, k))
        np.add.at(chain, labels[graph.left], wrong[graph.right])
        np.add.at(chain.T, labels[graph.right], wrong[graph.left])
        n = len(labels)
        field.node += speed * (graph.features.T @ wrong / n - decay * field.node)
        field.chain += speed * (chain / n - decay * field.chain)
    return field


def piece_labels(found: list[tuple], spans: list[tuple[int, int, int]]) -> list[int]:
    """Label of each piece: the kind of a pattern span that covers most of it."""
    labels = []
    for start, end, *_ in found:
        cover = [(min(end, b) - max(start, a), kind + 1) for kind, a, b in spans if a < end and start < b]
        best = max(cover, default=(0, 0))
        labels.append(best[1] if 2 * best[0] > end - start else 0)
    return labels


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          documents: int = TRAINING_DOCUMENTS) -> Field:
    """Fit the field on a sample of ``documents`` documents, labelled by the patterns."""
    sample = hashed_sample(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")),
                           documents, "id", "text")
    kept = sample.where(F.col("text").rlike("[0-9@]"))

    def shapes(batches):
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = pieces(text)
                labels = piece_labels(found, pattern_spans(text))
                rows.append([{"start": a, "end": b, "link": key, "features": f, "label": y}
                             for (a, b, key, f), y in zip(found, labels, strict=True)])
            yield pa.RecordBatch.from_arrays([pa.array(rows, shape)], ["pieces"])

    shape = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("link", pa.string()),
                                ("features", pa.list_(pa.int32())), ("label", pa.int32())]))
    rows = kept.select("text").mapInArrow(shapes, (
        "pieces array<struct<start:int,end:int,link:string,features:array<int>,label:int>>")).collect()
    rows.sort(key=str)
    graph = build_graph([[(p.start, p.end, p.link, p.features) for p in r.pieces] for r in rows])
    return fit_field(graph, np.array([p.label for r in rows for p in r.pieces], int))


def all_spans(field: Field, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
    """(kind number, start, end, from a pattern) of each text, by kind, then start."""
    base = [pattern_spans(t) for t in texts]
    nodes = [pieces(t) if SIGN.search(t) else [] for t in texts]
    spans = [[(*s, True) for s in found] for found in base]
    if not any(nodes):
        return spans
    known = [y for found, fixed in zip(nodes, base, strict=True) for y in piece_labels(found, fixed)]
    chances = marginals(field, build_graph(nodes), np.array(known))
    best, at = chances.argmax(axis=1), 0
    for found, fixed, out in zip(nodes, base, spans, strict=True):
        for i, (start, end, *_) in enumerate(found, at):
            if best[i] and chances[i, best[i]] >= CONFIDENCE and not any(
                    a < end and start < b for _, a, b in fixed):
                out.append((int(best[i]) - 1, start, end, False))
        at += len(found)
        out.sort()
    return spans


def find_personal_data(docs: DataFrame, field: Field, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Spans of personal data in each whole text: ``doc_id`` and ``spans``.

    Positions count code points, ends are exclusive; spans come by kind, then
    start.  ``base`` marks those of the fixed patterns.  There is one row per
    input row; null and empty texts have no spans.
    """
    def work(batches):
        for batch in text_slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for k, a, b, base in found]
                    for found in all_spans(field, texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, SPANS)],
                                             ["doc_id", "spans"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, spans {SPAN_TYPE}")


def masked(text: str, spans: list[tuple]) -> str:
    """The text with each span replaced by its kind in brackets; overlaps become one."""
    out, done = [], 0
    for kind, start, end in sorted((s[:3] for s in spans), key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_personal_data(docs: DataFrame, field: Field, text_column: str = "text",
                       length_column: str | None = None) -> DataFrame:
    """The same rows and columns with personal data masked in the text.

    ``length_column``, if given, is set to the new number of code points.  Null
    texts stay null.
    """
    names = docs.columns
    at = names.index(text_column)
    wide = docs.toDF(*[f"c{i}" for i in range(len(names))])

    def work(batches):
        for batch in text_slices(batches, f"c{at}"):
            texts = batch.column(at).to_pylist()
            found = all_spans(field, [t or "" for t in texts])
            new = [None if t is None else masked(t, s) for t, s in zip(texts, found, strict=True)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(new, batch.schema.field(at).type))

    out = wide.mapInArrow(work, wide.schema).toDF(*names)
    if length_column:
        out = out.withColumn(length_column, F.length(text_column).cast(docs.schema[length_column].dataType))
    return out
