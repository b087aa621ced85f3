"""Token-id files of compressed byte planes.

Ids are stored in document order. A chunk holds whole documents; its ids are
cut into blocks of fixed size, and each block is transposed: first the lowest
byte of every id, then the next byte, and so on. Bytes of one plane resemble
each other (the upper planes are mostly zero), so each plane is compressed on
its own with zstandard.

Chunks are rows of a Parquet table, so any store that Spark writes to can hold
them and a lost task is simply written again. The columns beside the planes
are the chunk index: a reader finds documents and plane sizes there without
touching the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.frames import map_batches
from claimlens.llm.tokens import encoder, tokenizer_definition

BLOCK = 1 << 16  # ids in a block
CHUNK = 1 << 20  # ids in a chunk, unless its last document is longer
PLANES = 4
LEVEL = 3

CHUNKS = "shard int, chunk int, n_ids long, documents array<long>, lengths array<long>, plane_sizes array<int>, planes binary"


def to_planes(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed planes of unsigned 32-bit ids, block by block, and the size of each plane."""
    press = zstandard.ZstdCompressor(level=LEVEL)
    planes = []
    for a in range(0, len(ids), BLOCK):
        block = ids[a : a + BLOCK].astype("<u4").view(np.uint8).reshape(-1, PLANES)
        planes += [press.compress(np.ascontiguousarray(block[:, k]).tobytes()) for k in range(PLANES)]
    return [len(p) for p in planes], b"".join(planes)


def from_planes(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that :func:`to_planes` stored."""
    unpress = zstandard.ZstdDecompressor()
    ends = np.cumsum([0, *sizes])
    blocks = []
    for a in range(0, len(sizes), PLANES):
        columns = [np.frombuffer(unpress.decompress(planes[ends[k] : ends[k + 1]]), np.uint8) for k in range(a, a + PLANES)]
        blocks.append(np.column_stack(columns).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint32)


def write_token_planes(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all documents in ascending id order and write their chunks to ``path``.

    Every document ends with ``end_id``; a null text is empty and still has
    that id. Repeated ids are written each; an empty table gives an empty file
    table.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, chunk = TaskContext.get().partitionId(), 0
        documents: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def finished() -> pa.RecordBatch:
            nonlocal documents, parts, held, chunk
            sizes, planes = to_planes(np.concatenate(parts))
            row = {
                "shard": shard, "chunk": chunk, "n_ids": held, "documents": documents, "lengths": [len(p) for p in parts],
                "plane_sizes": sizes, "planes": planes,
            }
            kinds = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary())
            documents, parts, held, chunk = [], [], 0, chunk + 1
            return pa.record_batch([pa.array([v], kind) for v, kind in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            ids, first = encoder(definition.value).encode(batch.column(1), end_id)
            for document, a, b in zip(batch.column(0).to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                documents.append(document)
                parts.append(ids[a:b])
                held += b - a
                if held >= CHUNK:
                    yield finished()
        if documents:
            yield finished()

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    source.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(work, CHUNKS).write.parquet(path)


def read_token_planes(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (little-endian unsigned 32-bit)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row per written partition
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    starts = shards.select("shard", before.alias("shard_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("chunk")) - F.col("n_ids")
    index = chunks.select("shard", "chunk", "n_ids").withColumn("inside", inside).join(starts, "shard")
    placed = chunks.drop("n_ids").join(F.broadcast(index.select("shard", "chunk", (F.col("shard_start") + F.col("inside")).alias("start"))), ["shard", "chunk"])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns: list[list] = [[], [], [], []]
        for row in batch.to_pylist():
            ids, at = from_planes(row["plane_sizes"], row["planes"]), 0
            for document, length in zip(row["documents"], row["lengths"]):
                for column, value in zip(columns, (document, row["start"] + at, length, ids[at : at + length].tobytes())):
                    column.append(value)
                at += length
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "start", "n_tokens", "ids"])

    rows = placed.select("documents", "lengths", "plane_sizes", "planes", "start")
    return map_batches(rows, work, "doc_id long, start long, n_tokens long, ids binary")
