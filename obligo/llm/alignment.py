"""Alignment of the tokens that two tokenizers cut from the same texts.

Tokenizer A is a byte-level BPE vocabulary, tokenizer B a sentence-piece model.
Both see a text with a space before it.  Walking along both token sequences,
every pair of tokens that share bytes is a link, and every place where both end
a token is a cut; the tokens between two cuts form a group.

The walk is done in lockstep: one pointer into A and one into B for each text of
a batch, kept in arrays, so that one step advances all texts at once.  Texts that
are finished leave the arrays.  Long texts are walked in several stretches, which
start at cuts.

How often a pair of ids is linked in the whole corpus is counted from compact
books: a book holds the links of two megabytes of text as numbers of its own
distinct pairs.  The counts reach the books again in portions of bounded size.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import text_slices
from obligo.llm.tokens import byte_alphabet
from obligo.session import checkpoint_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
#: Text bytes of a book; bounds a Python worker's memory, about 100 times as much.
BOOK_BYTES = 2 << 20
#: Pairs of ids with their counts that are sent to all tasks at a time, about 32 MB.
PORTION_PAIRS = 2_000_000
#: Tokens after which a long text may start another stretch.
STRETCH_TOKENS = 1024
#: The split pattern of the byte-level vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long overflows the stack of the fast encoder.
LONG_SPACE = re.compile(r"\s{2000}")


class Vocabulary:
    """The bytes of every token id, and its decimal form."""

    def __init__(self, tokens: list[bytes]):
        self.pool = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        numbers = [str(i).encode() for i in range(len(tokens))]
        width = max(map(len, numbers)) + 1
        #: Digits of each id, with one more place for the mark after it.
        self.digits = np.frombuffer(b"".join(n.ljust(width, b"\0") for n in numbers), np.uint8).reshape(-1, width)
        self.widths = np.array([len(n) for n in numbers])

    def spelled(self, ids: np.ndarray) -> bytes:
        """The joined bytes of some tokens."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.pool[np.repeat(self.starts[ids] - ends + sizes, sizes)
                         + np.arange(ends[-1] if len(ends) else 0)].tobytes()

    def numbers(self, ids: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Rows of decimal digits, each followed by its mark, filled up with zero bytes."""
        out = self.digits[ids]
        out[np.arange(len(ids)), self.widths[ids]] = marks
        return out


class Tokenizers:
    """Both tokenizers of a process."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer
        self.exact = Tokenizer.from_file(byte_vocabulary)
        self.exact.encode_special_tokens = True
        special = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        alphabet = byte_alphabet()
        tokens = {i: word.encode() if word in special else bytes(alphabet[c] for c in word)
                  for word, i in self.exact.get_vocab().items()}
        ranks = {token: i for i, token in tokens.items() if self.exact.id_to_token(i) not in special}
        # The same merges by another library, several times as fast.
        self.fast = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.a = Vocabulary([tokens.get(i, b"") for i in range(max(tokens) + 1)])
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.b = Vocabulary([bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i)
                             else self.pieces.id_to_piece(i).replace("▁", " ").encode()
                             for i in range(self.pieces.get_piece_size())])

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) >= 2000 and LONG_SPACE.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.fast.encode_to_numpy(text, disallowed_special=())


@cache
def tokenizers(byte_vocabulary: str, piece_model: str) -> Tokenizers:
    """Both tokenizers; Python workers keep them from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizers(byte_vocabulary, piece_model)


def walk(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of texts whose tokens follow each other in two arrays.

    ``ends_a`` and ``ends_b`` are the last byte places of all tokens, counted
    through all texts, and ``sizes_a`` the number of A tokens of each text, none
    0.  Returns the places of the linked tokens in A and in B, and the places of
    the tokens in A and in B after which there is a cut.
    """
    text_ends = np.cumsum(sizes_a)
    # Texts start after cuts, and long ones may start again after any cut.
    tries = np.arange(STRETCH_TOKENS, len(ends_a), STRETCH_TOKENS) - 1
    found = np.minimum(np.searchsorted(ends_b, ends_a[tries]), len(ends_b) - 1)
    starts = np.union1d(np.r_[0, text_ends[:-1]], tries[ends_b[found] == ends_a[tries]] + 1)
    i, stop = starts, np.r_[starts[1:], len(ends_a)]
    j = np.searchsorted(ends_b, np.r_[-1, ends_a[starts[1:] - 1]], "right")
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(i):
        links_a.append(i)
        links_b.append(j)
        a, b = ends_a[i], ends_b[j]
        cut = a == b
        cuts_a.append(i[cut])
        cuts_b.append(j[cut])
        i, j = i + (a <= b), j + (b <= a)
        open_ = i < stop
        if not open_.all():
            i, j, stop = i[open_], j[open_], stop[open_]
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (links_a, links_b, cuts_a, cuts_b))


def group_texts(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray,
                cuts_b: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The groups of each text, as ``a1,a2|b1;a3|b2,b3`` in decimal ids.

    ``cuts_a`` and ``cuts_b`` are in ascending order; ``sizes`` counts the A and B
    tokens of each text together.
    """
    marks_a, marks_b = np.full(len(ids_a), ord(",")), np.full(len(ids_b), ord(","))
    marks_a[cuts_a], marks_b[cuts_b] = ord("|"), ord(";")
    # A group's A tokens come first, after the B tokens of the groups before it.
    place_a = np.arange(len(ids_a)) + np.repeat(np.r_[0, cuts_b[:-1] + 1], np.diff(cuts_a, prepend=-1))
    place_b = np.arange(len(ids_b)) + np.repeat(cuts_a + 1, np.diff(cuts_b, prepend=-1))
    rows = np.zeros((len(ids_a) + len(ids_b), max(a.digits.shape[1], b.digits.shape[1])), np.uint8)
    rows[place_a, :a.digits.shape[1]] = a.numbers(ids_a, marks_a)
    rows[place_b, :b.digits.shape[1]] = b.numbers(ids_b, marks_b)
    used = rows != 0
    ends = np.cumsum(used.sum(axis=1))[np.cumsum(sizes) - 1]
    text = rows[used].tobytes()
    return [text[start:end - 1] for start, end in zip(np.r_[0, ends[:-1]], ends, strict=True)]


def book_of(texts: list[str], tools: Tokenizers) -> dict:
    """Token, group and link numbers of some texts, their groups, and their links by pair number.

    A text that either tokenizer does not give back byte by byte has no tokens.
    """
    spaced = [" " + t if t else "" for t in texts]
    whole = np.array([bool(t) for t in texts], bool)
    found = []
    for vocabulary, lists in ((tools.a, [tools.encode_a(t) for t in spaced]),
                              (tools.b, tools.pieces.encode(texts, num_threads=1))):
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = (np.concatenate(lists).astype(np.int32) if vocabulary is tools.a
               else np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())))
        found.append((ids, sizes))
        joined = vocabulary.spelled(ids)
        ends = np.r_[0, np.cumsum(vocabulary.sizes[ids])][np.cumsum(sizes)].tolist()
        whole &= np.array([joined[start:end] == t.encode() for start, end, t in zip([0, *ends[:-1]], ends, spaced,
                                                                                   strict=True)], bool)
    kept = np.flatnonzero(whole)
    numbers = np.zeros((4, len(texts)), np.int64)
    groups = [b""] * len(texts)
    links = np.empty(0, np.int64)
    if len(kept):
        (ids_a, sizes_a), (ids_b, sizes_b) = ((ids[np.repeat(whole, sizes)], sizes[kept]) for ids, sizes in found)
        links_a, links_b, cuts_a, cuts_b = walk(np.cumsum(tools.a.sizes[ids_a]), np.cumsum(tools.b.sizes[ids_b]), sizes_a)
        cuts_a.sort()
        cuts_b.sort()
        # Each step of the walk passes one token, or two at a cut; that orders the links.
        place = links_a + links_b - np.repeat(np.arange(len(cuts_a)), np.diff(cuts_a, prepend=-1))[links_a]
        links = np.empty(len(place), np.int64)
        links[place] = ids_a[links_a].astype(np.int64) << 32 | ids_b[links_b]
        n_groups = np.diff(np.searchsorted(cuts_a, np.cumsum(sizes_a)), prepend=0)
        numbers[:, kept] = sizes_a, sizes_b, n_groups, sizes_a + sizes_b - n_groups
        for i, text in zip(kept, group_texts(tools.a, tools.b, ids_a, ids_b, cuts_a, cuts_b, sizes_a + sizes_b), strict=True):
            groups[i] = text
    pairs, codes, times = np.unique(links, return_inverse=True, return_counts=True)
    # Frequent pairs get small numbers, which compress well.
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order))
    return {"numbers": numbers, "groups": groups, "links": rank[codes], "pairs": pairs[order], "times": times[order]}


COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokens(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hashed: bool = False,
                 byte_vocabulary: str | None = None, piece_model: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    Returns one row per input row: ``doc_id``; the numbers of A and B tokens, groups and
    links ``n_a, n_b, n_groups, n_links``; ``n_best``, the links whose pair of ids is
    linked as often in all documents as any pair with the same B id; ``count_sum``,
    the sum over links of how often their pair is linked in all documents; and
    ``groups``, as ``a1,a2|b1;a3|b2,b3`` in decimal ids, or with ``hashed`` the
    SHA-256 of that in lowercase hex.

    Texts that are null, empty, or changed by a tokenizer have zeros and empty
    groups.  Repeated rows, repeated ids and null ids are rows like any other.  A very long
    text is encoded whole, in a book of its own.  An empty table gives an empty
    result.  Other input columns are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_vocabulary or os.path.join(folder, BYTE_VOCABULARY), piece_model or os.path.join(folder, PIECE_MODEL))
    spark = docs.sparkSession
    checkpoint_dir(spark)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    ids_type = source.limit(0).toArrow().schema.field("doc_id").type
    longs = pa.list_(pa.int64())
    schema = pa.schema([("book", pa.int64()), ("doc_ids", pa.list_(ids_type)), *[(c, longs) for c in COUNTS],
                        ("groups", pa.list_(pa.string())), ("links", pa.binary()), ("pairs", longs), ("times", longs)])

    def write(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", BOOK_BYTES):
            found = book_of(pc.fill_null(batch.column("text"), "").to_pylist(), tokenizers(*files))
            groups = [hashlib.sha256(g).hexdigest() if g and hashed else g.decode() for g in found["groups"]]
            yield pa.RecordBatch.from_pylist([{
                "book": number, "doc_ids": batch.column("doc_id").to_pylist(),
                **dict(zip(COUNTS, found["numbers"], strict=True)), "groups": groups,
                "links": pa.compress(found["links"].tobytes(), "zstd", asbytes=True),
                "pairs": found["pairs"], "times": found["times"]}], schema)
            number += 1

    books = source.mapInArrow(write, f"book long, doc_ids array<{kind}>, " + "".join(
        f"{c} array<long>, " for c in COUNTS) + "groups array<string>, links binary, pairs array<long>, "
        "times array<long>").checkpoint()

    counts = (books.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).groupBy(F.col("x.pairs").alias("pair"))
              .agg(F.sum("x.times").alias("times")).withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = counts.groupBy("b").agg(F.max("times").alias("most"))
    counts = counts.join(most, "b").select("pair", "times", (F.col("times") == F.col("most")).alias("best")).checkpoint()
    portions = max(1, -(-counts.count() // PORTION_PAIRS))

    def with_counts(portion: int) -> DataFrame:
        """Documents with the sums over the links that a portion of the pairs covers."""
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(portions)) == portion).orderBy("pair").toArrow()
        shared = spark.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("pair", "times", "best")))

        def read(batches):
            pair, times, best = shared.value
            for batch in batches:
                for row in range(batch.num_rows):
                    own = {c: batch.column(c)[row] for c in batch.schema.names}
                    sizes = own["n_links"].values.to_numpy()
                    pairs = own["pairs"].values.to_numpy()
                    at = np.minimum(np.searchsorted(pair, pairs), max(0, len(pair) - 1))
                    here = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
                    links = np.frombuffer(pa.decompress(own["links"].as_buffer(), 4 * int(sizes.sum()), "zstd"), np.uint32)
                    ends = np.cumsum(sizes)
                    sums = []
                    for values in (best, times):
                        total = np.r_[0, np.cumsum(np.where(here, values[at] if len(pair) else 0, 0)[links])]
                        sums.append(total[ends] - total[ends - sizes])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(sizes), own["book"].as_py())), pa.array(np.arange(len(sizes))),
                         own["doc_ids"].values, *[own[c].values for c in COUNTS], *map(pa.array, sums),
                         own["groups"].values], names)

        names = ["book", "place", "doc_id", *COUNTS, "n_best", "count_sum", "groups"]
        return books.drop("times").mapInArrow(read, f"book long, place long, doc_id {kind}, " + "".join(
            f"{c} long, " for c in (*COUNTS, "n_best", "count_sum")) + "groups string")

    parts = with_counts(0)
    for portion in range(1, portions):
        parts = parts.unionByName(with_counts(portion))
    if portions == 1:
        return parts.drop("book", "place")
    return parts.groupBy("book", "place").agg(
        *[F.first(c).alias(c) for c in ("doc_id", *COUNTS)], F.sum("n_best").alias("n_best"),
        F.sum("count_sum").alias("count_sum"), F.first("groups").alias("groups")).drop("book", "place")
