"""Incremental secret scan over a ledger of text versions.

Every version of a text is addressed by the SHA-256 of its content (its blob),
so a text that appears under many paths, or returns later, is one blob. The
ledger records which rules have scanned which blob. A scan reads only blobs
that some current rule version has not seen, once each, and joins the findings
back to every path.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.frames import broadcast_if_small, map_batches

SPANS = "array<struct<kind: string, start: long, end: long>>"
LEDGER = f"blob binary, rules array<string>, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches are secrets when ``group`` has ``least`` characters or more.

    Raise ``version`` with every change, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)

# A private key runs through its END line. Where that is missing, it runs over the lines of base64 that follow.
_BREAK = r"""(?:[\s"'>#*,|]|\\[nrt])"""
PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}++(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}++[A-Za-z0-9+/]{{16,}}+={{0,2}}+)++(?:{_BREAK}++[A-Za-z0-9+/]++={{0,2}}+(?={_BREAK}*+(?:[\r\n]|\\[nr]|\Z)))?+)?+)"
)

# Published formats of private keys and of access tokens.
RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
)


def find_spans(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[dict]:
    """Secrets of a text by start, then in rule order; positions are code points."""
    found = [
        (m.start(), order, {"kind": rule.kind, "start": m.start(), "end": m.end()})
        for order, (rule, pattern) in enumerate(rules)
        for m in pattern.finditer(text)
        if len(m[rule.group]) >= rule.least
    ]
    return [span for _, _, span in sorted(found, key=lambda x: x[:2])]


def blob_address(text: Column) -> Column:
    """Content address of a text; null is the empty text."""
    return F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256))


def in_order(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """Distinct spans by start, then in rule order."""
    order = F.array(*[F.lit(r.kind) for r in rules])
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))
    )
    return F.transform(F.array_sort(F.array_distinct(keyed)), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def scan_unseen(versions: DataFrame, path: str = "path", text: str = "text", ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: each blob of ``versions`` that some rule has not scanned yet.

    A row holds the blob, the rules (with versions) that scanned it now, and
    the spans they found. Append the rows to the ledger once they are written.
    """
    addressed = versions.select(F.col(path).alias("path"), blob_address(F.col(text)).alias("blob"))
    names = F.array(*[F.lit(r.name) for r in rules])
    first = addressed.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is None:
        unseen = first.withColumn("rules", names)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        missing = F.when(F.col("seen").isNull(), names).otherwise(F.array_except(names, "seen"))
        unseen = first.join(seen, "blob", "left").select("blob", "path", missing.alias("rules")).where("size(rules) > 0")
    texts = versions.select(F.col(path).alias("path"), F.col(text).cast("string").alias("text"))
    # Copies of a path are one version only if their texts agree, so the blob is checked again.
    chosen = texts.join(broadcast_if_small(unseen), "path").where(blob_address(F.col("text")) == F.col("blob"))
    compiled = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [
            find_spans(text or "", [x for x in compiled if x[0].name in wanted])
            for text, wanted in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
        ]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.record_batch([batch.column(0), batch.column(2), pa.array(spans, kind)], names=["blob", "rules", "spans"])

    return map_batches(chosen.select("blob", "text", "rules"), work, LEDGER)


def findings_by_path(versions: DataFrame, ledger: DataFrame, path: str = "path", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``versions`` with the spans that the current ``rules`` found in its blob: ``path``, ``blob``, ``spans``."""
    # Spans of a rule's earlier versions are left out.
    kinds = F.array(*[F.when(F.array_contains("rules", r.name), r.kind) for r in rules])
    current = F.filter("spans", lambda s: F.array_contains(kinds, s["kind"]))
    found = ledger.where("size(spans) > 0").select("blob", current.alias("spans")).where("size(spans) > 0")
    found = found.groupBy("blob").agg(in_order(F.flatten(F.collect_set("spans")), rules).alias("spans"))
    addressed = versions.select(F.col(path), blob_address(F.col(text)).alias("blob"))
    return addressed.join(broadcast_if_small(found), "blob", "left").select(path, "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every found span replaced by ``[kind]``; of overlapping spans the first start counts."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        kept = F.concat(state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["), span["kind"], F.lit("]"))
        inner = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["done"].alias("done"))
        return F.when(span["start"] < state["at"], inner).otherwise(F.struct(span["end"].alias("at"), kept.alias("done")))

    rest = lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
