"""Phrases whose words stand together far more often than chance would have it.

Texts are cut into shards, and every shard gets an FM-index over word numbers:
the word before each place, with places sorted by the words that follow. All
places of a phrase are one interval of that order. Through the index an
interval extends to the left by a word, and it splits where the next word to
the right differs, so a few passes over the index count every phrase of a
shard. Counts are summed across shards; a phrase is extended only where all
of its parts are frequent, which loses none, as no phrase is more frequent
than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.frames import settled
from claimlens.llm.words import text_bytes

LONGEST = 5  # words in a phrase
SHARD_BYTES = 10 << 20  # text in a shard, unless one text is longer
MISSING_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS = np.zeros(256, bool)
_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _ENDS.copy()
_GAP[[0x20, 0x09]] = True

INDEX = "shard long, before binary, words array<string>, langs array<string>, lang_words array<long>"
COUNTED = "shard long, at long, n long, size int, lang string, phrase string"


def piece_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a text column in order (A-Z as a-z), and which of them begin a piece.

    A piece ends at a punctuation mark, a line end or the end of a text.
    """
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    inside = ~_GAP[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    first = np.zeros(len(start) + 1, bool)
    first[np.searchsorted(start, np.flatnonzero(_ENDS[data]))] = True
    first[np.searchsorted(start, offsets)] = True
    ends = np.append(np.append(0, np.cumsum(inside))[start], inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(ends), pa.py_buffer(data[inside]))
    return words, first[:-1]


def sorted_places(symbols: np.ndarray, size: int) -> np.ndarray:
    """Places of a circular text in the order of their next ``size`` symbols."""
    rank, known = symbols.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while known < size:
        step = min(known, size - known)
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -step)
        order = np.argsort(key)
        key = key[order]
        rank[order] = np.append(0, np.cumsum(key[1:] != key[:-1]))
        known += step
    return order


def word_index(langs: pa.Array, texts: pa.Array) -> dict:
    """FM-index of some texts. Words are numbered from 1, those of each language apart; 0 ends a piece."""
    symbols, words, names, sizes = [np.zeros(1, np.int32)], [], [], []
    known = 0
    for lang in langs.unique().to_pylist():
        coded, first = piece_words(texts.filter(pc.equal(langs, lang)))
        coded = coded.dictionary_encode()
        numbers = np.zeros(len(first) + int(first.sum()), np.int32)
        numbers[np.arange(len(first)) + np.cumsum(first)] = coded.indices.to_numpy() + known + 1
        known += len(coded.dictionary)
        symbols.append(numbers)
        words.append(coded.dictionary)
        names.append(lang)
        sizes.append(len(coded.dictionary))
    text = np.concatenate(symbols)
    before = text[sorted_places(text, LONGEST) - 1]
    return {
        "before": zstandard.ZstdCompressor(level=3).compress(before.tobytes()),
        "words": pa.concat_arrays(words) if words else pa.array([], pa.large_string()),
        "langs": names,
        "lang_words": sizes,
    }


def indexed(docs: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """One FM-index per shard of ``docs``."""

    def shard(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        index = word_index(rows.column(0).combine_chunks(), rows.column(1).combine_chunks())
        columns = [
            pa.array([(TaskContext.get().partitionId() << 32) + number]), pa.array([index["before"]], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0, len(index["words"])], pa.int32()), index["words"].cast(pa.string())),
            pa.array([index["langs"]], pa.list_(pa.string())), pa.array([index["lang_words"]], pa.list_(pa.int64())),
        ]
        return pa.record_batch(columns, names=["shard", "before", "words", "langs", "lang_words"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, number = [], 0, 0
        for batch in batches:
            ends = text_bytes(batch.column(1))[1]
            row = 0
            while row < batch.num_rows:
                end = max(row + 1, int(np.searchsorted(ends, ends[row] + SHARD_BYTES - size, side="right")) - 1)
                held.append(batch.slice(row, end - row))
                size += int(ends[end] - ends[row])
                row = end
                if size >= SHARD_BYTES or row < batch.num_rows:
                    yield shard(number, held)
                    held, size, number = [], 0, number + 1
        if held:
            yield shard(number, held)

    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(MISSING_LANGUAGE))
    source = docs.select(lang.alias("lang"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    return source.mapInArrow(work, INDEX)


def counted_phrases(index: dict, shortest: int, longest: int, frequent: tuple[int, np.ndarray, np.ndarray] | None) -> Iterator[dict]:
    """Count the phrases of ``shortest`` to ``longest`` words in one index, a table per length.

    ``frequent`` holds the length, first rows and counts of known frequent
    phrases; longer ones are counted where all their parts of that length are
    among them. Without it single words are counted.
    """
    before = np.frombuffer(zstandard.ZstdDecompressor().decompress(index["before"]), np.int32)
    n = len(before)
    # Row p is the text one word to the left of row follow[p], which it begins with: first[p].
    follow = np.argsort(before, kind="stable").astype(np.int32)
    first = before[follow]
    known, part = 1, first > 0
    if frequent:
        known, at, size = frequent
        change = np.zeros(n + 1, np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        part = np.cumsum(change[:-1]) > 0
    whole = part
    begins = np.append(True, first[1:] != first[:-1])
    lang_ends = np.cumsum(index["lang_words"])
    for length in range(1, longest + 1):
        if length > 1:
            group = np.cumsum(begins, dtype=np.int32)[follow]
            begins = np.append(True, (first[1:] != first[:-1]) | (group[1:] != group[:-1]))
        if length > known:
            whole = part & whole[follow]
        if length >= shortest:
            starts = np.flatnonzero(begins)
            sizes = np.diff(np.append(starts, n))
            kept = whole[starts]
            starts, sizes = starts[kept], sizes[kept]
            place, words = starts, []
            for _ in range(length):
                words.append(index["words"].take(pa.array(first[place] - 1)))
                place = follow[place]
            lang = np.searchsorted(lang_ends, first[starts] - 1, side="right")
            phrase = pc.binary_join_element_wise(*words, " ") if length > 1 else words[0]
            yield {"at": starts, "n": sizes, "size": length, "lang": pa.array(index["langs"], pa.string()).take(pa.array(lang)), "phrase": phrase}


def _rows(shard: int, tables: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    for t in tables:
        n = len(t["at"])
        columns = [pa.array(np.full(n, shard)), pa.array(t["at"]), pa.array(t["n"]), pa.array(np.full(n, t["size"], np.int32)), t["lang"], t["phrase"].cast(pa.string())]
        yield pa.record_batch(columns, names=["shard", "at", "n", "size", "lang", "phrase"])


def _index_of(row: dict, words: pa.Array) -> dict:
    return {"before": row["before"], "words": words, "langs": row["langs"], "lang_words": row["lang_words"]}


def _word_counts(indexes: DataFrame) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in ("shard", "before", "langs", "lang_words")}
                yield from _rows(row["shard"], counted_phrases(_index_of(row, batch.column("words")[k].values), 1, 1, None))

    return indexes.mapInArrow(work, COUNTED)


def _longer(indexes: DataFrame, frequent: DataFrame, known: int, longest: int) -> DataFrame:
    """Counts of phrases beyond ``known`` words whose parts of that length are all in ``frequent``."""

    def work(index: pa.Table, parts: pa.Table) -> pa.Table:
        found = []
        if index.num_rows and parts.num_rows:
            row = {c: index.column(c)[0].as_py() for c in ("shard", "before", "langs", "lang_words")}
            places = known, parts.column("at").to_numpy(), parts.column("n").to_numpy()
            found = list(_rows(row["shard"], counted_phrases(_index_of(row, index.column("words")[0].values), known + 1, longest, places)))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string()]
        return pa.Table.from_batches(found, pa.schema(list(zip(["shard", "at", "n", "size", "lang", "phrase"], kinds))))

    return indexes.groupBy("shard").cogroup(frequent.select("shard", "at", "n").groupBy("shard")).applyInArrow(work, COUNTED)


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    """Rows of phrases that all shards together hold ``least`` times, with that sum as ``total``."""
    total = F.sum("n").over(Window.partitionBy("lang", "phrase"))
    return settled(counts.withColumn("total", total).where(F.col("total") >= least), "frequent-phrases")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``top`` collocations of two to five words per language.

    A phrase that stands ``least`` times or more is cut in two where its parts
    explain it best; with counts ``a`` of the phrase, ``l`` and ``r`` of the
    parts and ``n`` words in the language, it scores floor(1000 a n / (l r)) at
    that cut (the first of equal ones). Phrases that only ever stand inside one
    longer phrase are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent phrase,
    then to the first in byte order.

    A null text is empty, a null language is ``und``; repeated rows count each;
    an empty table has no collocations. Other columns are ignored.
    """
    indexes = settled(indexed(docs, lang_column, text_column), "word-indexes")
    words = settled(_word_counts(indexes), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    single = _frequent(words, least)
    pairs = _frequent(_longer(indexes, single, 1, 2), least)
    longer = _frequent(_longer(indexes, pairs, 2, LONGEST), least)
    known = single.unionByName(pairs).unionByName(longer).select("lang", "phrase", "size", F.col("total").alias("a")).distinct()
    known = settled(known, "phrase-counts")
    return _ranked(known, totals, top)


def _ranked(known: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    phrases = known.where("size > 1")
    word = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(word, first, size), " ")
    inner = phrases.where("size > 2").select("lang", "a", F.explode(F.array(part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    # A phrase of two words or more has the count of a longer one around it only if it never stands elsewhere.
    free = phrases.join(inner, ["lang", "phrase", "a"], "left_anti")
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    count = lambda name, out: known.select("lang", F.col("phrase").alias(name), F.col("a").alias(out))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cuts = cuts.join(count("head", "l"), ["lang", "head"]).join(count("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    cuts = cuts.withColumn("above", exact("a") * exact("words") * F.lit(1000)).withColumn("below", exact("l") * exact("r"))
    scored = cuts.withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r", F.col("words").alias("n"))).alias("best"))
    rows = best.select("lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Ranks inside parts of a language first, so that no task sorts all of its phrases.
    rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
