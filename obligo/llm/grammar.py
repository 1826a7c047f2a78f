"""Token ids in files, compressed by pair replacement.

A block of documents is stored as a grammar: the frequent pairs of neighbouring
ids are replaced by new symbols, round after round, in the manner of Re-Pair.
Each round takes all frequent pairs at once, the most frequent first, so a
block needs a few passes of array work and not one per rule.  No symbol spans
two documents.  With the length of every symbol's expansion stored beside the
rules, any document, or any stretch of one, is decoded on its own.

Files are Parquet: one row per block with its documents' ids in ascending
order, the rules and the symbols.
"""

from __future__ import annotations

import uuid
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obligo.llm.batches import bucket_of, bucket_starts, text_slices
from obligo.llm.tokens import tokenizer, vocabulary_path
from obligo.session import checkpoint_dir

#: Symbols from here on are rules; ids lie below.
FIRST_RULE = 1 << 17
#: A pair is replaced if a block has it this often.
LEAST_COUNT = 24
RULES_PER_ROUND = 8192
ROUNDS = 6
#: Text bytes of a block and rows of a shard.
BLOCK_BYTES = 4 << 20
ROWS_PER_SHARD = 10_000

SCRAMBLE = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """Rules of a block; rule ``i`` is symbol ``FIRST_RULE + i``."""

    pairs: np.ndarray      # rules x 2 symbols, earlier ones only
    lengths: np.ndarray    # ids that each rule expands to

    def widths(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        rules = symbols >= FIRST_RULE
        out = np.ones(len(symbols), np.int64)
        out[rules] = self.lengths[symbols[rules] - FIRST_RULE]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        rules = symbols >= FIRST_RULE
        if not rules.any():
            return symbols
        # All rules are written out once, after the plain symbols, and copied from there.
        plain = np.where(rules, 0, symbols)
        pool = np.concatenate([plain, self.written])
        widths = self.widths(symbols)
        starts = np.arange(len(symbols))
        starts[rules] = len(symbols) + (np.cumsum(self.lengths) - self.lengths)[symbols[rules] - FIRST_RULE]
        ends = np.cumsum(widths)
        return pool[np.repeat(starts - ends + widths, widths) + np.arange(ends[-1])]

    @cached_property
    def written(self) -> np.ndarray:
        """The ids of all rules, one after the other."""
        symbols = self.pairs.ravel()
        while (rules := symbols >= FIRST_RULE).any():
            at = np.cumsum(rules + 1) - 1          # last place of each symbol's expansion
            out = np.empty(at[-1] + 1, symbols.dtype)
            out[at] = symbols
            pair = self.pairs[symbols[rules] - FIRST_RULE]
            out[at[rules] - 1], out[at[rules]] = pair[:, 0], pair[:, 1]
            symbols = out
        return symbols

    def stretch(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document, expanding only the symbols they touch."""
        ends = np.cumsum(self.widths(symbols))
        a, b = np.searchsorted(ends, [start, stop - 1], "right") if stop > start else (0, -1)
        part = symbols[a:b + 1]
        skipped = ends[a - 1] if a else 0
        return self.expand(part)[start - skipped:stop - skipped]


def frequent(hashes: np.ndarray) -> np.ndarray:
    """Up to ``RULES_PER_ROUND`` hashes that occur at least ``LEAST_COUNT`` times, rarest first."""
    ordered = np.sort(hashes)
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    counts = np.diff(heads, append=len(ordered))
    often = np.flatnonzero(counts >= LEAST_COUNT)
    often = often[np.argsort(counts[often], kind="stable")][-RULES_PER_ROUND:]
    return ordered[heads[often]]


def compress(ids: np.ndarray, counts: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """Grammar, symbols, and symbols per document of the ids of some documents."""
    symbols = ids.astype(np.uint32)
    last = np.zeros(len(symbols), bool)
    last[np.cumsum(counts[counts > 0]) - 1] = True
    pairs, lengths = [np.empty((0, 2), np.uint32)], [np.empty(0, np.int64)]
    rules = 0
    for _ in range(ROUNDS):
        keys = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        hashes = ((keys * SCRAMBLE) >> np.uint64(32)).astype(np.uint32)
        chosen = frequent(hashes[~last[:-1]])
        if not len(chosen):
            break
        # A small table finds the rule of a pair; where two pairs collide, the more frequent stays.
        table = np.zeros(1 << 16, np.uint16)
        table[chosen >> 16] = np.arange(len(chosen))
        rule = table[hashes >> 16]
        at = np.flatnonzero((chosen[rule] == hashes) & ~last[:-1])
        rule, found = rule[at], keys[at]
        pair = np.zeros(len(chosen), np.uint64)
        pair[rule] = found
        same = pair[rule] == found
        at, rule = at[same], rule[same]
        # Of overlapping pairs every other one is replaced.
        run = np.r_[True, at[1:] != at[:-1] + 1] if len(at) else np.empty(0, bool)
        number = np.arange(len(at))
        kept = (number - np.maximum.accumulate(np.where(run, number, 0))) % 2 == 0
        at, rule = at[kept], rule[kept]
        used = np.bincount(rule, minlength=len(chosen)) > 0
        new = np.stack([pair[used] >> np.uint64(32), pair[used] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32)
        known = Grammar(np.concatenate(pairs), np.concatenate(lengths))
        pairs.append(new)
        lengths.append(known.widths(new[:, 0]) + known.widths(new[:, 1]))
        symbols[at] = FIRST_RULE + rules + (np.cumsum(used) - 1)[rule]
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules += len(new)
        if len(at) < len(symbols) // 200:
            break
    sizes = np.zeros(len(counts), np.int64)
    sizes[counts > 0] = np.diff(np.flatnonzero(last) + 1, prepend=0)
    return Grammar(np.concatenate(pairs), np.concatenate(lengths)), symbols, sizes


BLOCK = ("shard int, start long, tokens long, doc_ids array<{id}>, n_tokens array<long>, n_symbols array<long>, "
         "rules binary, rule_lengths binary, symbols binary")


def write_token_files(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                      vocabulary: str | None = None) -> DataFrame:
    """Write the token ids of all documents to ``path`` in ascending order of id.

    Returns the files read back.  Each text is followed by the end id; null
    and empty texts have only that.  Equal ids follow in the order of their
    texts, null ids come first.  ``start`` counts the ids before a block in its
    shard.
    """
    vocabulary = vocabulary or vocabulary_path()
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType
    starts = bucket_starts(source, "doc_id", ROWS_PER_SHARD)
    dealt = (source.withColumn("shard", bucket_of("doc_id", starts))
             .repartitionById(len(starts) + 1, F.col("shard").cast("int"))
             .sortWithinPartitions("doc_id", "text"))

    def work(batches):
        start = 0
        for batch in text_slices(batches, "text", BLOCK_BYTES):
            ids, counts = tokenizer(vocabulary).encode(batch.column("text"))
            grammar, symbols, sizes = compress(ids, counts)
            yield pa.RecordBatch.from_pylist([{
                "shard": batch.column("shard")[0].as_py(), "start": start, "tokens": len(ids),
                "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": counts, "n_symbols": sizes,
                "rules": grammar.pairs.astype("<u4").tobytes(),
                "rule_lengths": grammar.lengths.astype("<u4").tobytes(),
                "symbols": symbols.astype("<u4").tobytes()}], schema)
            start += len(ids)

    longs = pa.list_(pa.int64())
    ids_type = source.limit(0).toArrow().schema.field("doc_id").type
    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("tokens", pa.int64()),
                        ("doc_ids", pa.list_(ids_type)), ("n_tokens", longs), ("n_symbols", longs),
                        ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbols", pa.binary())])
    dealt.mapInArrow(work, BLOCK.format(id=kind.simpleString())).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def read_grammar(row: dict) -> tuple[Grammar, list[np.ndarray]]:
    """Grammar and the symbols of each document of a stored block."""
    grammar = Grammar(np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
                      np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64))
    symbols = np.frombuffer(row["symbols"], "<u4")
    return grammar, np.split(symbols, np.cumsum(row["n_symbols"])[:-1])


def token_digest(files: DataFrame) -> DataFrame:
    """Per stored document ``doc_id, start, n_tokens, ids_crc32``, decoded from the files.

    ``start`` counts the ids of all documents before it.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard, that is per several thousand documents.
    shards = (files.groupBy("shard").agg(F.sum("tokens").alias("total"))
              .select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("shard_start")))
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()

    def work(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                grammar, symbols = read_grammar(row)
                ids = grammar.expand(np.concatenate(symbols)).astype("<u4")
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                data = memoryview(ids).cast("B")
                digests = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(ends), pa.int32()), batch.column("doc_ids")[i].values,
                     pa.array(starts + row["start"]), pa.array(row["n_tokens"], pa.int64()),
                     pa.array(digests, pa.int64())], ["shard", "doc_id", "place", "n_tokens", "ids_crc32"])

    found = files.select("shard", "start", "doc_ids", "n_tokens", "n_symbols", "rules", "rule_lengths",
                         "symbols").mapInArrow(
        work, f"shard int, doc_id {kind}, place long, n_tokens long, ids_crc32 long")
    return found.join(shards, "shard").select("doc_id", (F.col("shard_start") + F.col("place")).alias("start"),
                                              "n_tokens", "ids_crc32")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new path in the shared folder for the files of one run."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
