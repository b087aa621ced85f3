"""Packing tokenised documents into training sequences by harmonic classes.

A document's rest after its full sequences falls into a class by the number of
such rests that fit a sequence: class ``k`` holds lengths above capacity /
(k + 1) and up to capacity / k. ``k`` rests of class ``k`` fill a sequence, so
every worker packs its own documents with a few short lists and no search. The
room that such a sequence leaves is filled with the head of the next document.
What is left at the end is cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tokens import encoder, tokenizer_definition

Piece = tuple[int, int, np.ndarray, int]  # document, start in it, ids, tokens of the document


class Packer:
    """Packs one worker's documents; finished pieces gather in ``done`` as (piece, sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.classes: dict[int, list[Piece]] = defaultdict(list)
        self.open: list[Piece] = []  # a filled class's sequence that still has room
        self.room = 0
        self.done: list[tuple[Piece, int, int]] = []

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((piece, self.sequences, offset))
            offset += len(piece[2])
        self.sequences += 1

    def add(self, document: int, ids: np.ndarray) -> None:
        total, at = len(ids), 0
        if self.open:
            at = min(self.room, total)
            self.open.append((document, 0, ids[:at], total))
            self.room -= at
            if not self.room:
                self._close(self.open)
                self.open = []
        while total - at >= self.capacity:
            self._close([(document, at, ids[at : at + self.capacity], total)])
            at += self.capacity
        if at < total:
            k = self.capacity // (total - at)
            waiting = self.classes[k]
            waiting.append((document, at, ids[at:].copy(), total))
            if len(waiting) == k:
                del self.classes[k]
                self.room = self.capacity - sum(len(p[2]) for p in waiting)
                if self.room:
                    self.open = waiting
                else:
                    self._close(waiting)

    def finish(self) -> None:
        """Cut what is still waiting into full sequences and, at last, powers of two."""
        waiting = self.open + [p for k in sorted(self.classes) for p in self.classes[k]]
        left = sum(len(p[2]) for p in waiting)
        waiting.reverse()
        while left:
            size = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= size
            pieces = []
            while size:
                document, start, ids, total = waiting.pop()
                if len(ids) > size:
                    waiting.append((document, start + size, ids[size:], total))
                pieces.append((document, start, ids[:size], total))
                size -= len(pieces[-1][2])
            self._close(pieces)
        self.classes.clear()
        self.open = []


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Pieces of all documents in sequences of at most ``capacity`` tokens (a power of two).

    Each document is encoded and ends with ``end_id``; a null text is empty and
    still has that id. Returns ``id_column``, ``start`` (in its document),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (in the sequence). Sequences are full or a
    power of two long. Repeated rows are packed each; an empty table gives no
    pieces. Documents are packed where they are read, without a shuffle.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first_sequence = Packer(capacity), TaskContext.get().partitionId() << 32

        def finished() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            columns = [
                pa.array([p[0] for p, _, _ in done], pa.int64()),
                pa.array([p[1] for p, _, _ in done], pa.int64()),
                pa.array([len(p[2]) for p, _, _ in done], pa.int64()),
                pa.array([p[2].tobytes() for p, _, _ in done], pa.binary()),
                pa.array([p[3] for p, _, _ in done], pa.int64()),
                pa.array([first_sequence + s for _, s, _ in done], pa.int64()),
                pa.array([o for _, _, o in done], pa.int64()),
            ]
            return pa.record_batch(columns, names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            ids, first = encoder(definition.value).encode(batch.column(1), end_id)
            for document, a, b in zip(batch.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                packer.add(document, ids[a:b])
            yield finished()
        packer.finish()
        yield finished()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string"))
    packed = source.mapInArrow(work, "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("id", id_column)
