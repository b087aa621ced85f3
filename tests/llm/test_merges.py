"""The merge transducer and the incremental decoder against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from claimlens.llm import merges
from claimlens.llm.tokens import TextEncoder, tokenizer_definition

CHARACTERS = "aAbBéÉßΣσçİ 　\x85\xa0 \t\n.,'\"!?<|>0129½Ⅷ한국어日本🙂́̈\x1c\x00&-_st'slldve"
ODD = [
    None, "", " ", "<|endoftext|>", "a<|endoftext|> b", "x <|endoftext|>", "<|startoftext|>a<|endoftext|><|endoftext|>", "<|EndOfText|>",
    "a<|EndOfText|><|endoftext|>", "  <|endoftext|>  ", "don't <|endoftext|>'s", "<|endoftext", "|>", "a" * 20000, "ab" * 9000 + " x", "=-" * 9000,
]


def made_texts(seed=3, n=1500):
    """Texts of odd characters, made up for the test, and one very long word."""
    draw = random.Random(seed)
    texts = ["".join(draw.choice(CHARACTERS) for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return texts + ODD + ["".join(draw.choice("abcdeinthe") for _ in range(30000))]


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


@pytest.mark.parametrize("kind", [TextEncoder, merges.MergeEncoder])
def test_same_ids_as_library(definition, kind):
    texts, library = made_texts(), Tokenizer.from_str(definition)
    ids, first = kind(definition).encode(pa.array(texts), 7)
    got = [ids[a : b - 1].tolist() for a, b in zip(first[:-1], first[1:])]
    assert got == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_decodes_in_any_parts(definition):
    library, decoder, draw = Tokenizer.from_str(definition), merges.TextDecoder(definition), random.Random(1)
    for _ in range(1000):
        ids = [draw.randrange(49000) for _ in range(draw.randint(0, 9))]
        cut = draw.randint(0, len(ids))
        text = decoder.feed(np.array(ids[:cut], np.int64)) + decoder.feed(np.array(ids[cut:], np.int64)) + decoder.finish()
        assert text == library.decode(ids, skip_special_tokens=False)


def test_lookahead_of_a_small_list():
    # "b c" may undo "a b", which may undo "x a": three symbols back at most.
    assert merges.lookahead([("b", "c"), ("a", "b"), ("x", "a")]) == 3
    assert merges.lookahead([("x", "a"), ("a", "b"), ("b", "c")]) == 1


def test_windows_change_no_token(definition, monkeypatch):
    encoder, draw = merges.MergeEncoder(definition), random.Random(2)
    word = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(5000))
    whole = encoder.merges.encode([word])[0]
    monkeypatch.setattr(merges, "WINDOW", 50)
    assert np.concatenate(list(encoder.merges.stream(word))).tolist() == whole


def test_round_trips(spark, monkeypatch):
    monkeypatch.setattr(merges, "SLICE", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), made_texts(n=200) + [" many words <|endoftext|>, all the same" * 900]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, id string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in merges.round_trips(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(text)), row.doc_id
    assert merges.round_trips(docs.where("false"), path).collect() == []
