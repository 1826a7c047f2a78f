"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are searched through a hierarchy of masked bit patterns.  An
upper node is a pattern (a mask and the bits under it) shared by all its
fingerprints.  The top nodes are dealt over the cluster: the 64 bits are cut
into one part more than the allowed number of differences, so two near
fingerprints agree on a whole part and meet in its node.  A node with too many
fingerprints gets children by cutting its free bits in the same way; as the
free bits run out, no node can outgrow one task.

Inside a task the fingerprints of a node are sorted by Gray rank, which puts
similar patterns side by side.  Blocks of neighbours form the lower nodes;
each keeps only the bits that its fingerprints share beyond the parent's.  A
search walks down with the differences counted so far and leaves a block as a
whole once they exceed the limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obligo.llm.batches import text_slices
from obligo.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: A node with more fingerprints than this is divided further, while it has enough free bits.
NODE_LIMIT = 16_384
FANOUT = 8
QUERY_BLOCK = 256
#: Fingerprints that a task searches at a time, unless one node holds more.
SEARCH_ROWS = 1 << 16

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Set bits of every byte value, most significant first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, over the hashes of all word shingles of a text.

    Words are separated by ASCII white space, with A-Z in lower case.  A text
    with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(line, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-shingle_words]].tolist()
    stops = (ends[shingle_words - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, stops, strict=True)),
                         np.uint64, len(starts))
    columns = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    counts = np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``fingerprint`` (its 64 bits as a signed long) per input row."""
    def work(batches):
        for batch in text_slices(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    source = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
                         F.col(text_column).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(work, f"doc_id {kind}, text_hash long, fingerprint long")


def parts_of(free: int, parts: int) -> list[int]:
    """Masks that cut the set bits of ``free`` into runs of nearly equal length."""
    bits = [1 << i for i in range(64) if free >> i & 1]
    return [sum(run.tolist()) for run in np.array_split(np.array(bits, object), parts)]


def signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def gray_rank(pattern):
    """Column: position of a 64-bit pattern in the Gray-code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        pattern = pattern.bitwiseXOR(F.shiftrightunsigned(pattern, shift))
    return pattern


def link_search(patterns: np.ndarray, group: np.ndarray, max_bits: int) -> np.ndarray:
    """Least index of a fingerprint that each one is linked to, directly or through others.

    ``patterns`` are distinct within a group and sorted by group, then Gray
    rank; links never leave a group.
    """
    n = len(patterns)
    first = np.r_[True, group[1:] != group[:-1]]
    start = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    place = np.arange(n) - start
    # levels[0] are the fingerprints, each next level blocks of FANOUT nodes.
    starts, masks, values = [np.arange(n)], [np.full(n, ALL_BITS, np.uint64)], [patterns]
    every, some = patterns, patterns
    width = 1
    while True:
        width *= FANOUT
        heads = np.flatnonzero(place % width == 0)
        below = np.searchsorted(starts[-1], heads)
        every, some = np.bitwise_and.reduceat(every, below), np.bitwise_or.reduceat(some, below)
        starts.append(heads)
        masks.append(~(every ^ some))
        values.append(every)
        if len(heads) == first.sum():
            break
    root = np.searchsorted(starts[-1], start)
    last = [np.r_[s[1:], n] for s in starts]
    least = np.arange(n)
    for at in range(0, n, QUERY_BLOCK):
        query = np.arange(at, min(n, at + QUERY_BLOCK))
        node = root[query]
        count = np.bitwise_count((patterns[query] ^ values[-1][node]) & masks[-1][node]).astype(np.int64)
        for level in range(len(starts) - 2, -1, -1):
            begin = np.searchsorted(starts[level], starts[level + 1][node])
            width = np.searchsorted(starts[level], last[level + 1][node]) - begin
            child = np.repeat(begin - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum())
            query, parent, count = (np.repeat(x, width) for x in (query, node, count))
            rest = masks[level][child] & ~masks[level + 1][parent]
            count = count + np.bitwise_count((patterns[query] ^ values[level][child]) & rest)
            keep = (count <= max_bits) & (last[level][child] > query + 1)
            query, node, count = query[keep], child[keep], count[keep]
        join(least, query, node)
    return least


def join(least: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a`` and ``b`` pairwise; every set is known by its least member."""
    while len(a):
        a, b = least[a], least[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(least, b, a)
        while True:
            deeper = least[least]
            if (deeper == least).all():
                break
            least[:] = deeper


def search_nodes(max_bits: int):
    """Task function: rows sorted by node and Gray rank to links (``a``, ``b``)."""
    def linked(pattern: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        least = link_search(pattern.view(np.uint64), node, max_bits)
        moved = np.flatnonzero(least != np.arange(len(least)))
        return pa.RecordBatch.from_arrays([pa.array(pattern[moved]), pa.array(pattern[least[moved]])], ["a", "b"])

    def work(batches):
        kept: list[np.ndarray] = []
        rows = 0
        for batch in batches:
            kept.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            rows += batch.num_rows
            if rows < SEARCH_ROWS:
                continue
            pattern, mask, value = np.concatenate(kept, axis=1)
            change = np.flatnonzero((mask[1:] != mask[:-1]) | (value[1:] != value[:-1])) + 1
            cut = change[-1] if len(change) else 0
            if cut:
                yield linked(pattern[:cut], np.searchsorted(change, np.arange(cut), "right"))
            kept, rows = [np.stack([pattern, mask, value])[:, cut:]], len(pattern) - cut
        if rows:
            pattern, mask, value = np.concatenate(kept, axis=1)
            new = np.r_[0, (mask[1:] != mask[:-1]) | (value[1:] != value[:-1])]
            yield linked(pattern, np.cumsum(new))

    return work


def near_links(patterns: DataFrame, max_bits: int = MAX_BITS, node_limit: int = NODE_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``patterns`` has one column ``fingerprint`` of distinct values.  Chains of
    links stand for all pairs of a node, so dense groups give no more links
    than they have members.
    """
    children = {0: [signed(m) for m in parts_of(ALL_BITS, max_bits + 1)]}
    level = patterns.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    done = None
    while True:
        below = F.create_map(*[x for mask, masks in children.items()
                               for x in (F.lit(mask).cast("long"), F.array(*[F.lit(m).cast("long") for m in masks]))])
        level = (level.select("fingerprint", F.explode(below[F.col("mask")]).alias("mask"))
                 .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))
        masks = [m for found in children.values() for m in found]
        free = {m: ALL_BITS & ~(m % (1 << 64)) for m in masks}
        full = None
        if max(f.bit_count() for f in free.values()) > node_limit.bit_length() - 1:
            full = level.groupBy("mask", "value").count().where(F.col("count") > node_limit).checkpoint()
        if full is None or full.isEmpty():
            done = level if done is None else done.unionByName(level)
            break
        # There are at most (parts x fingerprints / limit) full nodes.
        fits = level.join(full, ["mask", "value"], "left_anti")
        done = fits if done is None else done.unionByName(fits)
        level = level.join(full, ["mask", "value"], "left_semi").select("fingerprint", "mask")
        children = {m: [signed(m % (1 << 64) | part) for part in parts_of(f, max_bits + 1)] for m, f in free.items()}
    shared = done.groupBy("mask", "value").count().where(F.col("count") > 1).drop("count")
    return (done.join(shared, ["mask", "value"], "left_semi")
            .repartition("mask", "value")
            .sortWithinPartitions("mask", "value", gray_rank(F.col("fingerprint")))
            .select("fingerprint", "mask", "value")
            .mapInArrow(search_nodes(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    node_limit: int = NODE_LIMIT) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint``
    and ``component_id``, the smallest id that can be reached over
    fingerprints within ``max_bits`` bits.  Texts without words (null, empty)
    form one group.  A group without any id has a null component.
    """
    rows = fingerprints(docs, id_column, text_column, shingle_words).checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = near_links(distinct.select("fingerprint"), max_bits, node_limit)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    members = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = members.join(groups, "root").select("fingerprint", "root", "component_id")
    return rows.join(known, "fingerprint").select("doc_id", "text_hash", "fingerprint", "root", "component_id")


def keep_one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without their near-duplicates: the smallest id of each group stays.

    Columns are those of ``docs``.  Of rows that repeat an id and text one stays.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = found.groupBy("root").agg(F.min(order).alias("kept")).select(
        F.col("kept.doc_id").alias("__kept_id"), F.col("kept.text_hash").alias("__kept_hash"))
    text_hash = F.xxhash64(docs[text_column])
    matched = docs.withColumn("__text_hash", text_hash).join(
        kept, F.col(id_column).eqNullSafe(F.col("__kept_id")) & (F.col("__text_hash") == F.col("__kept_hash")))
    same = Window.partitionBy("__kept_id", "__kept_hash").orderBy("__kept_id")
    return matched.withColumn("__copy", F.row_number().over(same)).where("__copy = 1").select(*docs.columns)
