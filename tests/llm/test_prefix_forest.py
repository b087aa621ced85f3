"""The conversation trie against a dictionary of all beginnings."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from claimlens.llm import prefix_forest
from tests.llm.brute import WORD


def plain_nodes(conversations):
    """``conversations``: turns (role, text) by id."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) if children[node] else 1
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    up = lambda node: min(members[node[:-1]]) if node else -1
    return sorted((min(m), len(n), up(n), len(m), len(children[n]), leaves[n], saved[n], digest(n)) for n, m in members.items())


def made_conversations(seed, n=150):
    """Conversations made up for the test: few different turns, so that many begin alike or are equal."""
    draw = random.Random(seed)
    texts = ["", " ", "one", "one two", "drei  vier\tfünf\n", "x " * 40]
    turns = lambda: [(draw.choice(["user", "assistant", ""]), draw.choice(texts)) for _ in range(draw.choice([0, 1, 2, 3, 3, 5, 9]))]
    common = turns() + [("user", "the same")]
    return {draw.randrange(10**9) if k else 0: common if k % 3 == 0 else common[: k % 4] + turns() if k % 3 == 1 else turns() for k in range(n)}


def rows_of(conversations):
    return [(c, k if k else None, r or None, t or None, 1) for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]


@pytest.mark.parametrize("rows,seed", [(1, 1), (2, 2), (7, 3), (40, 4), (10**6, 5)])
def test_same_as_plain_trie(spark, monkeypatch, rows, seed):
    monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", max(1, min(rows, 10000)))
    try:
        made = made_conversations(seed)
        turns = spark.createDataFrame(rows_of(made), "conv_id long, turn long, role string, text string, words int")
        ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
        got = prefix_forest.prefix_nodes(turns, ids)
        assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in got.collect()) == plain_nodes(made)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_forest.prefix_nodes(turns).collect() == []
