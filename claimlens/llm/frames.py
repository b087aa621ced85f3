"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.llm.words import text_bytes
from claimlens.session import settled
from claimlens.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body reads it."""
    return F.transform(F.array(value), body)[0]


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | T.StructType) -> DataFrame:
    """Apply ``work`` to every Arrow batch of ``df``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)

    return df.mapInArrow(each, schema)


def map_slices(df: DataFrame, text: str, size: int, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """As :func:`map_batches`, with at most ``size`` bytes of the column ``text`` (or one longer text) at once."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, row = text_bytes(batch.column(text))[1], 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(ends, ends[row] + size, side="right")) - 1)
                yield work(batch.slice(row, end - row))
                row = end

    return df.mapInArrow(each, schema)


def broadcast_if_small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for a broadcast join if it has ``rows`` narrow rows at most.

    ``df`` is settled first, so it is computed once. A larger table is left to
    Spark's shuffle joins.
    """
    df = settled(df, "join-side")
    return F.broadcast(df) if df.count() <= rows else df
