"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.frames import read, settled
from claimlens.llm.leaked_templates import leaked_items
from claimlens.llm.licences import scan_licences
from claimlens.llm.line_quality import judged_documents
from claimlens.llm.merges import round_trips
from claimlens.llm.packing import pack_documents
from claimlens.llm.phrases import collocations
from claimlens.llm.secrets import BASE_RULES, findings_by_path, scan_unseen
from claimlens.llm.set_join import similar_documents
from claimlens.llm.token_planes import read_token_planes, write_token_planes
from claimlens.llm.toxicity import toxicity_scores
from claimlens.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE = 4096


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and line figures of every document, and whether it is kept."""
    return judged_documents(read(spark, data_dir, "documents"))[0]


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; ``held_out`` marks the last fifth."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scores = toxicity_scores(docs, labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted, "average", "strongest")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document by kind, with a digest of the base rules' spans and all spans as text."""
    docs = read(spark, data_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    ledger = settled(scan_unseen(docs), "ledger")
    found = findings_by_path(docs, ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*[r.kind for r in BASE_RULES]))
    return found.select(
        F.col("path").alias("doc_id"),
        *[count(rule.kind) for rule in BASE_RULES],
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, also with other numbers, units or names."""
    return leaked_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, a row per piece, with a checksum of its ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER), END_ID, SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to a token file of byte planes and read back, with a checksum of each one's ids."""
    path = scratch_path(spark, "token-planes")
    write_token_planes(read(spark, data_dir, "documents"), path, tokenizer_file(BYTE_TOKENIZER), END_ID)
    return read_token_planes(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: word shingles of three, similarity 0.9 or more."""
    return similar_documents(read(spark, data_dir, "documents"), size=3, percent=90)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document, with labels and how freely it may be reused."""
    found = scan_licences(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.col("openness").alias("score"),
    )


def tokenizer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by its merge list and decoded again, with a digest of both."""
    return round_trips(read(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language."""
    return collocations(read(spark, data_dir, "documents"), least=100, top=2000)
