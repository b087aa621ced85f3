"""Corpus operators on small made-up rows, against plain definitions."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import leaked_templates, licences, line_quality, packing, preferences, revisits, secrets, set_join, token_planes
from tests.llm.brute import WORD, components, repeated_words

DOCS = "doc_id long, text string, source string, lang string, id string, code string"
ODD = [None, "", " \n\t", "one", "one two", "Straße ① café　x", "a   b \n\n c's it'd. ok_1", "x " * 3000]


def vocabulary(seed, n=400):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def docs_frame(spark, texts, source="host"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source, "en", "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def near_copies():
    rng, words = random.Random(5), vocabulary(5)
    texts = []
    for base in range(12):
        body = rng.choices(words, k=rng.choice([12, 30, 60, 200]))
        for _ in range(rng.choice([1, 3, 30])):
            copy = list(body)
            for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy).title() if rng.random() < 0.2 else " ".join(copy))
    return dict(enumerate(texts + ODD + ODD))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(spark, near_copies, size, percent, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK", 8)
    monkeypatch.setattr(set_join, "PAIRED", 3)
    got = set_join.similar_documents(docs_frame(spark, near_copies.items()), size=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(near_copies, size, percent)


def test_sets_without_a_possible_partner_are_compared_once(spark, monkeypatch):
    monkeypatch.setattr(set_join, "PAIRED", 3)
    compared, compare = {}, set_join._possible_in_blocks

    def counted(placed, sketches, percent, closest):
        compared[closest] = placed.count()
        return compare(placed, sketches, percent, closest)

    monkeypatch.setattr(set_join, "_possible_in_blocks", counted)
    # A passage that all texts share, and some words of each one's own: common segments, but no links.
    rng = random.Random(3)
    passage, words = rng.choices(vocabulary(3), k=52), vocabulary(4, 600)
    texts = [" ".join(passage + words[10 * i : 10 * i + 10]) for i in range(60)]
    rows = set_join.similar_documents(docs_frame(spark, enumerate(texts))).collect()
    assert all(r.component_id == r.doc_id for r in rows)
    assert compared[True] > 0 and compared[False] == 0


def test_parity_bits_never_claim_more_differences_than_there_are():
    random = np.random.default_rng(5)
    for own, common, other in [(0, 40, 0), (3, 700, 9), (300, 300, 2000), (1, 0, 1), (5000, 20000, 10)]:
        a, shared, b = (random.integers(0, 1 << 63, n).astype(np.uint64) for n in (own, common, other))
        rows = [np.frombuffer(set_join.parity_bits(np.concatenate([x, shared])), np.uint8)[None] for x in (a, b)]
        width = min(row.shape[1] for row in rows)
        bits = np.bitwise_count(set_join.folded(rows[0], width) ^ set_join.folded(rows[1], width)).sum()
        assert bits <= own + other
        assert bits > 0 or own + other == 0 or own + other == 2



def test_line_quality_figures(spark):
    rng, words = random.Random(1), vocabulary(1, 60)
    texts = ODD + ["\n".join(" ".join(rng.choices(words, k=9)) for _ in range(12)) for _ in range(6)] + ["a b c #\na b c #\n\n" * 9]
    got, _ = line_quality.judged_documents(docs_frame(spark, enumerate(texts), source=None))
    for r in got.collect():
        text = texts[r.doc_id] or ""
        lines = [x for x in text.split("\n") if WORD.search(x)]
        found = WORD.findall(text)
        assert (r.n_words, r.word_chars) == (len(found), sum(map(len, found)))
        assert (r.n_symbols, r.n_dup_lines) == (sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)))
        assert r.n_repeat_words == repeated_words(text)


def test_boilerplate_is_removed_and_copies_are_kept(spark):
    rng, words = random.Random(2), vocabulary(2, 3000)
    line = lambda k: " ".join(rng.choices(words, k=k))
    menu, body = line(30), "\n".join(line(12) for _ in range(8))
    texts = [f"{menu}\n" + "\n".join(line(12) for _ in range(8)) for _ in range(40)] + [body] * 40 + [f"{menu}\n{menu}\n{line(5)}"]
    docs = docs_frame(spark, enumerate(texts))
    verdict, gone = line_quality.judged_documents(docs)
    kept = {r.doc_id: r.kept for r in verdict.collect()}
    assert [i for i, k in kept.items() if not k] == [80]
    cleaned = docs.join(gone, "doc_id").select("doc_id", line_quality.without_lines(F.col("text"), F.col("gone")).alias("text")).collect()
    assert {r.doc_id for r in cleaned} == {*range(40), 80} and all(menu not in r.text for r in cleaned)


def test_pages_that_are_mostly_template_are_rejected_and_edited_copies_are_kept(spark):
    rng, words = random.Random(6), vocabulary(6, 3000)
    line = lambda k: " ".join(rng.choices(words, k=k))
    menu, notice = "\n".join(line(5) for _ in range(8)), line(25)
    pages = [f"{menu}\n{line(14)}\n{notice}" for _ in range(40)]
    body, copies = [line(12) for _ in range(10)], []
    for _ in range(200):
        copy = list(body)
        for k in rng.sample(range(10), 2):
            copy[k] += " " + rng.choice(words)
        copies.append("\n".join(copy))
    article = "\n".join(line(12) for _ in range(8))
    stubs = [f"{menu}\n{notice}"] * 30
    texts = pages + stubs + copies + [article] * 40
    verdict, gone = line_quality.judged_documents(docs_frame(spark, enumerate(texts)))
    assert {r.doc_id for r in verdict.collect() if not r.kept} == {r.doc_id for r in gone.collect()} == set(range(70))


def test_pages_with_little_text_of_their_own_are_rejected(spark):
    rng, words = random.Random(12), vocabulary(12, 3000)
    line = lambda k: " ".join(rng.choices(words, k=k))
    template = [line(12) for _ in range(10)]
    texts = ["\n".join([*template[:6], line(8), *template[6:]]) for _ in range(60)] + [line(60)]
    verdict, _ = line_quality.judged_documents(docs_frame(spark, enumerate(texts)))
    assert {r.doc_id for r in verdict.collect() if r.kept} == {60}


def test_a_repeated_line_counts_the_same_in_a_large_host(spark):
    rng, words = random.Random(7), vocabulary(7, 3000)
    line = lambda k: " ".join(rng.choices(words, k=k))
    notice = line(15)
    texts = [f"{line(60)}\n{notice}" if i < 30 else line(60) for i in range(6000)]
    _, gone = line_quality.judged_documents(docs_frame(spark, enumerate(texts)))
    assert {r.doc_id for r in gone.collect()} == set(range(30))


# The credentials below are made up for this test.
SECRETS = ['api_key = "abc123def"', "token: short", "AKIA" + "Z" * 16, "f" * 24, "secret: token: abcdefgh", "ghp_" + "aZ" * 18]


def test_secret_ledger_scans_each_blob_and_rule_once(spark):
    texts = [f"é {s} end" for s in SECRETS] + [f"é {SECRETS[0]} end", None, ""]
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    old = secrets.BASE_RULES[:1]
    ledger = secrets.scan_unseen(versions, rules=old).persist()
    assert ledger.count() == 7  # equal texts are one blob, null is the empty text
    assert secrets.scan_unseen(versions, ledger=ledger, rules=old).count() == 0
    more = secrets.scan_unseen(versions, ledger=ledger).persist()
    assert more.count() == 7 and all(old[0].name not in r.rules for r in more.collect())
    found = {r.path: [(s.kind, s.start, s.end) for s in r.spans] for r in secrets.findings_by_path(versions, ledger.unionByName(more)).collect()}
    assert found[0] == found[6] == [("assign", 2, 2 + len(SECRETS[0]) - 1)]
    assert found[1] == found[4] == found[7] == found[8] == []
    assert [k for k, _, _ in found[2]] == ["access"] and found[3] == [("hex", 2, 26)] and found[5] == [("forge_token", 2, 42)]


def test_private_keys_are_masked_whole(spark):
    # The keys are random text made up for this test.
    rng = random.Random(8)
    line = lambda k: "".join(rng.choices("ABCDabcd0123+/", k=k))
    body = "\n".join([line(64), line(64), line(21) + "="])
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{info}{body}\n{end}", f"{begin}\n{body}", f"{begin}\n{info}{body}", f"{begin}\n{body}\n{end}".replace("\n", "\\n"), begin]
    texts = [f"before {k}\nSome words after" for k in keys] + [f"{keys[2]}\n\n{keys[0]}\nSome words after"]
    versions = spark.createDataFrame(list(enumerate(texts)), "path long, text string")
    old = secrets.Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----")
    ledger = secrets.scan_unseen(versions, rules=(*secrets.BASE_RULES, old)).persist()
    ledger = ledger.unionByName(secrets.scan_unseen(versions, ledger=ledger)).persist()
    found = secrets.findings_by_path(versions, ledger)
    assert all([s.kind for s in r.spans].count("private_key") == (2 if r.path == 6 else 1) for r in found.collect())
    rows = versions.join(found, "path").select("path", secrets.masked(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r.path: r.text for r in rows} == {i: "before [private_key]\nSome words after" for i in range(6)} | {6: "[private_key]\n\n[private_key]\nSome words after"}


def test_masking_keeps_the_rest(spark):
    spans = [("hex", 2, 4), ("assign", 3, 6), ("hex", 8, 9)]
    row = spark.createDataFrame([("0123456789", spans)], f"text string, spans {secrets.SPANS}")
    assert row.select(secrets.masked(F.col("text"), F.col("spans"))).first()[0] == "01[hex]67[hex]9"


def test_licence_expressions():
    assert licences.postfix("MIT or Apache-2.0 and GPL-2.0-only with Classpath-exception-2.0") == [
        "MIT", "Apache-2.0", "GPL-2.0-only", "Classpath-exception-2.0", "with", "and", "or",
    ]
    assert licences.evaluate("(MIT OR GPL-3.0-or-later) AND CC-BY-NC-4.0") == ({"mit", "gpl-3", "cc-by-nc"}, 0.1)
    for broken in ("", "MIT OR", "(MIT", "MIT)", "MIT MIT", "AND MIT"):
        with pytest.raises(ValueError):
            licences.postfix(broken)
    assert licences.leading_expression("MIT. This file") is not None
    names = [f"name{k}" for k in range(500)]
    assert licences.evaluate(licences.leading_expression(f"({' OR '.join(names)}) and"))[0] == set(names)
    assert licences.leading_expression("MIT OR (GPL-2.0-only AND MIT) see (the file") == "MIT OR (GPL-2.0-only AND MIT)"


def test_licence_scan(spark):
    texts = ["Under the MIT-License, CC BY-NC CC BY-NC", "# SPDX-License-Identifier: (MIT OR GPL-3.0-only) rest", None, "no", "Apache License, Version 20", "word CC BY NC " * 50_000]
    got = {r.doc_id: r for r in licences.scan_licences(docs_frame(spark, enumerate(texts))).collect()}
    assert (got[0].places, got[0].base_labels) == ([0, 4, 7], ["cc-by-nc", "mit"])
    assert (got[1].labels, got[1].openness, got[1].places) == (["gpl-3", "mit"], 1.0, [])
    assert (got[2].n_words, got[2].labels, got[4].labels) == (0, [], [])
    assert got[5].places == list(range(1, 200_000, 4))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_and_token_files_hold_every_id(spark, near_copies, name, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [2], np.uint32) for i, t in near_copies.items()}
    docs = docs_frame(spark, near_copies.items()).repartition(3)

    pieces = packing.pack_documents(docs, path, 2, capacity=256).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(own.ids) == ids[i].tobytes()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]]
        total = own.length.sum()
        assert total <= 256 and total & (total - 1) == 0
    assert set(pieces.doc_id) == set(ids)

    token_planes.write_token_planes(docs, str(tmp_path / "ids"), path, 2)
    at = 0
    for r in token_planes.read_token_planes(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        assert (r.start, r.n_tokens, zlib.crc32(r.ids)) == (at, len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id].tobytes()))
        at += r.n_tokens
    assert at == sum(map(len, ids.values()))


def test_leaks_with_other_values(spark):
    item = "If Maria has 12 apples and gives 5 kg to Otto then Maria walks 12 miles home before lunch with all of them"
    other = item.replace("Maria", "Clara").replace("12", "31").replace("Otto", "Emil")
    mixed = item.replace("Maria has", "Clara has").replace("Maria walks", "Nadia walks")
    texts = [f"Some words first. {item}", f"So. {other} and on", f"So. {mixed} and on", "if then has and gives to home before lunch", None, ""]
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (7, item)], "item_id long, text string")
    got = {r.doc_id: r for r in leaked_templates.leaked_items(docs_frame(spark, enumerate(texts)), items).collect()}
    assert set(got) == {0, 1} and not got[0].altered and got[1].altered and got[0].item_id == 7


def test_short_items_and_excerpts_leak(spark):
    rng, words = random.Random(11), vocabulary(11)
    long = " ".join(rng.choices(words, k=80))
    excerpt, scrap = (" ".join(long.split()[30 : 30 + k]) for k in (13, 9))
    items = {1: "What is 12 + 30 * 4?", 2: "Who wrote it?", 3: long, 4: "17 + 4 = 21", 5: "", 6: "One"}
    texts = [
        "Easy. What is 12 + 30 * 4? It is 132.", "What is 7 + 5 * 2", "What is 12 - 30 * 4?", "He asked who wrote it? yes", "So: Who wrote it? Nobody",
        f"before {excerpt} after", f"before {scrap} after", "17 + 4 = 21", "18 + 4 = 22", None, "", "what is 12 + 30 * 4 then",
    ]
    got = leaked_templates.leaked_items(docs_frame(spark, enumerate(texts)), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.altered) for r in got.collect()} == {(0, 1, False), (1, 1, True), (4, 2, False), (5, 3, False), (7, 4, False)}


def test_preference_pairs(spark):
    # The chat turns are made up for this test.
    rows = [(1, s, 0, "user", "hi") for s in ("chosen", "rejected")] + [
        (1, "chosen", 1, "assistant", "yes"), (1, "rejected", 1, "assistant", "no"), (1, "rejected", 2, "user", None), (1, "rejected", 1, "assistant", "no"),
        (2, "chosen", 0, "user", "same"), (2, "rejected", 0, "user", "same"), (None, "chosen", 0, "user", "lost"), (3, "chosen", 5, "assistant", "x"),
    ]
    got = {r.pair_id: r for r in preferences.preference_pairs(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")).collect()}
    assert set(got) == {1, 2, 3}
    one = got[1]
    assert (one.prompt, one.chosen, one.rejected) == ("<|user|>\nhi\n", "<|assistant|>\nyes\n", "<|assistant|>\nno\n<|user|>\n\n")
    assert [tuple(s) for s in one.rejected_spans] == [(0, len("<|assistant|>\nno\n"))]
    assert (got[2].prompt_turns, got[2].chosen, got[2].rejected) == (1, "", "") and got[3].prompt == ""


def test_revisits_find_the_latest_response(spark):
    rng = random.Random(3)
    urls = ["http://www.A.org:80/x/?b=1&a=2&utm_id=3#top", "https://a.org/x?a=2&b=1", "//b.org", None]
    rows = []
    for i in range(400):
        kind = "response" if rng.random() < 0.2 else "revisit"
        rows.append((i, rng.choice(urls[:2] * 8 + urls), rng.randrange(90), kind, rng.choice(["v1", "v1", "W/v1", "v2", None]), None, {"date": str(i), "length": "1"}))
    frame = spark.createDataFrame(rows, "record_id long, url string, at int, kind string, etag string, last_modified string, headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolve_revisits(frame.withColumn("captured_at", F.timestamp_seconds("at"))).collect()}
    key = lambda u: {urls[0]: "a", urls[1]: "a"}.get(u, u)
    for i, url, at, kind, etag, _, headers in rows:
        if kind == "revisit":
            before = [r for r in rows if url and r[3] == "response" and key(r[1]) == key(url) and (r[2], r[0]) < (at, i)]
            base = max(before, key=lambda r: (r[2], r[0]), default=None)
            same = base and (etag is None or (base[4] or "").removeprefix("W/") == etag.removeprefix("W/"))
            assert got[i].outcome == ("missing" if base is None else "resolved" if same else "changed")
            assert got[i].refers_to == (base[0] if same else None) and got[i].headers["date"] == str(i)
