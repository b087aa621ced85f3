"""Licence scan: notice phrases, identifier tags and licence expressions.

One Aho-Corasick automaton finds all notice phrases of a text in one pass over
its words. Identifier tags (``SPDX-License-Identifier:``) carry expressions
such as ``(MIT OR Apache-2.0) AND BSD-3-Clause``; a shunting-yard parser puts
them in postfix order and evaluates how freely the text may be reused.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.frames import map_batches

# Phrases that always count, with the label each stands for.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Further opening words of public licence notices.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0-1",
    "free and unencumbered software released into the public domain": "unlicense",
}

# How freely text under a licence may be reused, by the start of its label.
OPENNESS = {"cc-by-nc": 0.1, "agpl": 0.3, "gpl": 0.4, "cc-by-sa": 0.5, "lgpl": 0.6, "mpl": 0.7}
PERMISSIVE = ("mit", "apache", "bsd", "isc", "zlib", "cc0", "cc-by", "unlicense", "0bsd")
UNKNOWN = 0.2

TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.ASCII | re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9.+-]+")
BINDING = {"or": 1, "and": 2, "with": 3}

# A-Z to a-z; every other ASCII byte that is neither letter nor digit to a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def label_of(identifier: str) -> str:
    """Label of a licence identifier: lower case, without a minor version or an ``-only`` or ``-or-later`` ending."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    name = re.sub(r"(\d)\.\d+$", r"\1", name)
    return re.sub(r"-\d$", "", name) if name.startswith("cc-") else name


def openness(label: str) -> float:
    """0 (no reuse) to 1 (free reuse) for one licence label."""
    for start, value in OPENNESS.items():
        if label.startswith(start):
            return value
    return 1.0 if label.startswith(PERMISSIVE) else UNKNOWN


def leading_postfix(text: str) -> tuple[list[str], int]:
    """Longest start of ``text`` that is a well-formed licence expression: in postfix order, and where it ends.

    One run of the shunting-yard algorithm, which remembers the last place where
    the expression was whole; prose may follow it. ``with`` binds closest, then
    ``and``, then ``or``. Without any such start, the result is empty.
    """
    out: list[str] = []
    waiting: list[str] = []
    whole: tuple[int, list[str], int] = (0, [], 0)
    operand, depth = True, 0
    for token in TOKEN.finditer(text):
        word = token[0].lower()
        follows = word in BINDING or word == ")"  # needs an operand before it
        if follows == operand or (word == ")" and not depth):
            break
        if word == "(":
            waiting.append(word)
            depth += 1
        elif word == ")":
            while waiting[-1] != "(":
                out.append(waiting.pop())
            waiting.pop()
            depth -= 1
        elif word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                out.append(waiting.pop())
            waiting.append(word)
        else:
            out.append(token[0])
        operand = word == "(" or word in BINDING
        if not operand and not depth:
            whole = len(out), waiting[::-1], token.end()
    return out[: whole[0]] + whole[1], whole[2]


def postfix(expression: str) -> list[str]:
    """A whole licence expression in postfix order; ValueError when its parts do not fit together."""
    out, end = leading_postfix(expression)
    if not out or TOKEN.search(expression, end):
        raise ValueError(f"no licence expression: {expression!r}")
    return out


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels in an expression, and its openness.

    A choice (``or``) is as open as its best side, a combination (``and``) as
    its strictest; an exception (``with``) leaves its licence's value.
    """
    labels: set[str] = set()
    stack: list[tuple[str, float]] = []
    for token in postfix(expression):
        if token in BINDING:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if token == "with":
                labels.discard(label_of(right))
                stack.append((left, a))
            else:
                stack.append(("", max(a, b) if token == "or" else min(a, b)))
        else:
            label = label_of(token)
            labels.add(label)
            stack.append((token, openness(label)))
    return labels, stack[0][1]


def leading_expression(text: str) -> str | None:
    """Longest start of ``text`` that is a well-formed expression; prose may follow it."""
    return text[: leading_postfix(text)[1]] or None


def automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrases, base in ((NOTICE_PHRASES, False), (BASE_PHRASES, True)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase.split()), label, base))
    found.make_automaton()
    return found


def scan_text(text: str, phrases: ahocorasick.Automaton) -> tuple:
    """Findings of one text: words, base word positions, base labels, all labels, openness."""
    words = text.encode("utf-8", "surrogatepass").translate(_PLAIN).split(b" ")
    words = [w for w in words if w]
    plain = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, values = [], set(), set(), []
    at = passed = 0  # words that end before a match, counted once from match to match
    for end, (phrase_words, label, is_base) in phrases.iter(plain):
        at, passed = end, passed + plain.count(" ", at, end)
        labels.add(label)
        values.append(openness(label))
        if is_base:
            base.add(label)
            places.append(passed - phrase_words)
    if "dentifier:" in text or "DENTIFIER:" in text:
        for tag in TAG.finditer(text):
            if expression := leading_expression(tag[1]):
                more, value = evaluate(expression)
                labels |= more
                values.append(value)
    return len(words), sorted(places), sorted(base), sorted(labels), min(values, default=0.0)


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence notices of every document.

    Returns ``id_column``, ``n_words``, ``places`` (word positions of the base
    phrases, from 0), ``base_labels`` and ``labels`` (sorted, distinct) and
    ``openness``: how freely the text may be reused under all notices found
    together, 0 without any. A null text is an empty one. Malformed
    expressions count up to where they are well formed. Repeated rows are
    scanned as they are; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        phrases = automaton()
        rows = [scan_text(text or "", phrases) for text in batch.column(1).to_pylist()]
        kinds = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64())
        return pa.record_batch(
            [batch.column(0), *(pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds))],
            names=[batch.schema.names[0], "n_words", "places", "base_labels", "labels", "openness"],
        )

    source = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = source.schema[0].dataType.simpleString()
    schema = f"`{id_column}` {kind}, n_words long, places array<long>, base_labels array<string>, labels array<string>, openness double"
    return map_batches(source, work, schema)
