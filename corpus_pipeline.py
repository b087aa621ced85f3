"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents its predecessor kept and returns them in the
same columns; the last returns the pieces of the training sequences. Results
are written between stages, so a stage can be run again on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.frames import broadcast_if_small, read, settled
from claimlens.llm.jobs import END_ID, SEQUENCE, WORD_TOKENIZER, tokenizer_file
from claimlens.llm.leaked_templates import leaked_items
from claimlens.llm.line_quality import judged_documents, without_lines
from claimlens.llm.packing import pack_documents
from claimlens.llm.secrets import findings_by_path, masked, scan_unseen
from claimlens.llm.set_join import similar_documents


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``; a character count follows the new text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules; remove lines their host repeats from the others."""
    verdict, gone = judged_documents(docs)
    rejected = verdict.where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(rejected), "doc_id", "left_anti").join(broadcast_if_small(gone), "doc_id", "left")
    return _with_text(docs, kept.withColumn("text", without_lines(F.col("text"), F.col("gone"))))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles."""
    groups = similar_documents(docs, size=5, percent=80)
    repeats = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(broadcast_if_small(repeats), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    leaks = leaked_items(docs, read(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by the name of its kind."""
    versions = docs.select(F.col("doc_id").alias("path"), "text")
    found = findings_by_path(versions, settled(scan_unseen(versions), "ledger"))
    found = found.where("size(spans) > 0").select(F.col("path").alias("doc_id"), "spans").distinct()
    marked = docs.join(broadcast_if_small(found), "doc_id", "left")
    return _with_text(docs, marked.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("spans")))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID, SEQUENCE)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("similar documents", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
