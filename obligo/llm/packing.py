"""Packing of documents into training sequences of several lengths.

Documents are routed by length to windows of 4096, 2048, 1024 or 512 tokens.
The longest windows are packed first: each takes one document of its tier and
then the best-fitting shorter ones, and a gap that no whole document fits is
filled with the head of one.  Every finished window is therefore full.  Each
task carries what is left from batch to batch and closes at most one
unfinished window.

Windows of one length are dealt to step groups that all hold the same number
of tokens, so that training steps cost the same whatever their window length.
"""

from __future__ import annotations

from bisect import bisect_right, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obligo.llm.batches import text_slices
from obligo.llm.tokens import tokenizer, vocabulary_path

WINDOWS = (4096, 2048, 1024, 512)
STEP_TOKENS = 1 << 17

SCHEMA = ("start long, length long, doc_tokens long, sequence_id long, offset long, window int, "
          "step_group long, ids binary")


class Packer:
    """Packs the pieces of one task; ``done`` collects (piece, sequence, offset, window, step group)."""

    def __init__(self, task: int, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows, self.step_tokens = windows, step_tokens
        self.next = task << 40
        self.made = dict.fromkeys(windows, 0)
        self.pool: list[tuple] = []      # (length, order, document, start), sorted
        self.order = 0
        self.done: list[tuple] = []

    def add(self, document, length: int) -> None:
        """Take in a document; whole longest windows are cut from a longer one at once."""
        start = 0
        while length - start >= self.windows[0]:
            self.close([(self.windows[0], 0, document, start)], self.windows[0])
            start += self.windows[0]
        self.put(length - start, document, start)

    def put(self, length: int, document, start: int) -> None:
        if length:
            insort(self.pool, (length, self.order, document, start), key=lambda p: p[:2])
            self.order += 1

    def take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most this length."""
        at = bisect_right(self.pool, most, key=lambda p: p[0])
        return self.pool.pop(at - 1) if at else None

    def close(self, pieces: list[tuple], window: int) -> None:
        # Step groups are numbered per task and window, in the order they fill.
        group = (self.next >> 40 << 40) + self.made[window] // (self.step_tokens // window) * len(self.windows)
        group += self.windows.index(window)
        offset = 0
        for piece in pieces:
            self.done.append((piece, self.next, offset, window, group))
            offset += piece[0]
        self.made[window] += 1
        self.next += 1

    def pack(self, final: bool = False) -> None:
        """Fill windows from the waiting pieces, the longest first."""
        for window, shorter in zip(self.windows, (*self.windows[1:], 0), strict=True):
            while self.pool and self.pool[-1][0] > shorter:
                pieces, gap = [], window
                while gap and (piece := self.take(gap)):
                    pieces.append(piece)
                    gap -= piece[0]
                if gap and self.pool:
                    # All that wait are longer than the gap: cut the head off the shortest.
                    length, _, document, start = self.pool.pop(0)
                    pieces.append((gap, 0, document, start))
                    self.put(length - gap, document, start + gap)
                    gap = 0
                if gap and not final:
                    for length, _, document, start in pieces:
                        self.put(length, document, start)
                    return
                self.close(pieces, window)


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   vocabulary: str | None = None, windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pieces of documents in training sequences.

    Each text's ids and the end id lie in exactly one piece each.  A row has
    ``doc_id``, the piece's ``start`` in its document and ``length``,
    ``doc_tokens``, its ``sequence_id`` and ``offset`` there, the sequence's
    ``window`` length and ``step_group``, and the ``ids`` as little-endian
    32-bit numbers.  Null and empty texts give one piece with the end id.
    Windows are powers of two, so full ones need no padding.
    """
    vocabulary = vocabulary or vocabulary_path()
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def rows(done):
        columns = list(zip(*((d[0], start, length, len(d[1]) // 4, sequence, offset, window, group,
                              d[1][4 * start:4 * (start + length)])
                             for (length, _, d, start), sequence, offset, window, group in done), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def work(batches):
        packer = Packer(TaskContext.get().partitionId(), windows, step_tokens)
        for batch in text_slices(batches, "text", 4 << 20):
            ids, counts = tokenizer(vocabulary).encode(batch.column("text"))
            data, at = ids.astype("<u4").tobytes(), 0
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), counts.tolist(), strict=True):
                packer.add((doc_id, data[4 * at:4 * (at + n)]), n)
                at += n
            packer.pack()
            if packer.done:
                yield rows(packer.done)
                packer.done = []
        packer.pack(final=True)
        if packer.done:
            yield rows(packer.done)

    ids_type = source.limit(0).toArrow().schema.field("doc_id").type
    types = [ids_type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()]
    names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
    return source.mapInArrow(work, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
