"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from claimlens.llm import phrases


def plain_collocations(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, f in counts.items():
        rows = []
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        for p, a in kept.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


def made_rows(seed=5, n=300):
    """Texts of few different words, made up for the test, so that phrases repeat and overlap."""
    draw = random.Random(seed)
    words = ["a", "A", "b", "é", "É", "c-d", "x\x00y", "日本", "the", "of"]
    gaps = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ! "]
    text = lambda: "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 30)))
    rows = [(draw.choice(["en", "en", "en", "de", None, ""]), text()) for _ in range(n)]
    return rows + [("en", None), ("en", ""), (None, " . "), ("en", "a " * 500), ("fr", "one two three four five six seven " * 20)]


@pytest.mark.parametrize("shard", [phrases.SHARD_BYTES, 300])
def test_same_as_plain_count(spark, monkeypatch, shard):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard)
    rows = made_rows()
    docs = spark.createDataFrame([(k, *row, "extra") for k, row in enumerate(rows)], "doc_id long, lang string, text string, phrase string").repartition(3)
    got = phrases.collocations(docs, least=5, top=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(rows, 5, 40)


def test_scores_beyond_64_bits(spark):
    known = spark.createDataFrame([("en", "a", 1, 3 * 10**12), ("en", "b", 1, 10**12 + 7), ("en", "a b", 2, 10**12)], "lang string, phrase string, size int, a long")
    totals = spark.createDataFrame([("en", 10**15)], "lang string, words long")
    (row,) = phrases._ranked(known, totals, 10).collect()
    assert row["score"] == 1000 * 10**12 * 10**15 // (3 * 10**12 * (10**12 + 7))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(docs).collect() == []
