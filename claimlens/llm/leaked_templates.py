"""Benchmark decontamination by canonical templates.

Numbers, units and names become typed placeholders, so a benchmark question
still matches after its values were changed. Windows of canonical words are
hashed and joined between benchmark items and documents. Where an item's value
occurs more than once, a document must put one value in all its places;
otherwise the match is a coincidence of form and is dropped.

Items without a usable window, because they are short or mostly values ("What
is 12 + 30 * 4?"), are matched whole: all canonical words and the operators
between them, standing as sentences of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.frames import broadcast_if_small, let, map_batches, settled
from claimlens.llm.words import Words, mix, powers, split_words, text_bytes, window_codes

WINDOW = 5
LITERALS = 3  # words of a window that are not placeholders, at least
SHARE = 0.5  # of an item's windows
RUN = 9  # windows in a row (13 words) that count whatever their share of the item
FILTER_BITS = 24

Window = tuple[int, int, int, list[str], int]

NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million half dozen".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams ounce ounces pound pounds ton tons ml l liter liters litre litres "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees kmh mph"
).split()

_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_SENTENCE = np.zeros(256, bool)
_SENTENCE[list(b".!?:;\n\"'(|")] = True
_OPERATOR = np.zeros(256, np.uint64)
_OPERATOR[list(b"+-*/=^<>%")] = mix(np.arange(1, 10, dtype=np.uint64))


def _codes(words: list[str]) -> np.ndarray:
    return split_words(pa.array(words)).code


@dataclass
class Template:
    """Canonical words of a batch of texts."""

    data: np.ndarray
    words: Words
    code: np.ndarray  # a number, unit or name has the code of its kind
    slot: np.ndarray  # is a placeholder
    opening: np.ndarray  # opens a sentence, with one entry more than words

    def values(self, start: int, size: int) -> list[str]:
        """What stands in the slots of ``size`` words."""
        places = start + np.flatnonzero(self.slot[start : start + size])
        return [bytes(self.data[self.words.start[j] : self.words.end[j]]).decode().lower() for j in places.tolist()]


def canonical(column: pa.Array) -> Template:
    """The words of a text column with typed placeholders for numbers, units and names."""
    data, _ = text_bytes(column)
    words = split_words(column, lower=True, space=_BREAK)
    if not len(words.code):
        return Template(data, words, words.code, np.zeros(0, bool), np.ones(1, bool))
    lead = data[words.start]
    number = ((lead >= 48) & (lead <= 57)) | np.isin(words.code, _codes(NUMBER_WORDS))
    unit = np.isin(words.code, _codes(UNITS)) & np.append(False, number[:-1])
    after = data[np.minimum(words.start + 1, len(data) - 1)]
    title = (lead >= 65) & (lead <= 90) & (words.end - words.start > 1) & (((after >= 97) & (after <= 122)) | (after >= 128))
    opening = np.append(True, _SENTENCE[data[words.end[:-1]]]) | _SENTENCE[data[np.maximum(words.start - 1, 0)]]
    opening[words.first[:-1][np.diff(words.first) > 0]] = True
    name = title & ~opening & ~number & ~unit
    code = words.code.copy()
    for kind, mark in enumerate((number, unit, name), 1):
        code[mark] = kind
    return Template(data, words, code, number | unit | name, np.append(opening, True))


def template_windows(texts: Template, wanted: np.ndarray | None = None) -> list[Window]:
    """Windows with enough literal words: row, position, hash, the values in their slots, and 0.

    ``wanted`` marks the leading hash bits of windows to return; without it all
    are returned. Texts shorter than a window have none.
    """
    words, n = texts.words, len(texts.code)
    if n < WINDOW:
        return []
    filled = np.convolve(texts.slot, np.ones(WINDOW, int), "valid")
    windows = window_codes(texts.code, WINDOW)
    use = (words.doc[: n - WINDOW + 1] == words.doc[WINDOW - 1 :]) & (filled <= WINDOW - LITERALS)
    if wanted is not None:
        use &= wanted[(windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
    out = []
    for k in np.flatnonzero(use).tolist():
        row = int(words.doc[k])
        out.append((row, k - int(words.first[row]), int(windows[k].view(np.int64)), texts.values(k, WINDOW) if filled[k] else [], 0))
    return out


def whole_sentences(texts: Template, sizes: list[int], wanted: np.ndarray | None = None) -> list[Window]:
    """Runs of ``sizes`` words between sentence bounds, as :func:`template_windows` returns them, each with its size.

    Their hash covers the operators between words. A run of nothing but
    placeholders keeps its values: its form alone would match any table.
    """
    words, n, out = texts.words, len(texts.code), []
    if not n:
        return out
    up, down = powers(n)
    operators = np.append(np.uint64(0), np.cumsum(_OPERATOR[texts.data]))
    between = np.append(np.uint64(0), operators[words.start[1:]] - operators[words.end[:-1]])
    sums = lambda code: np.append(np.uint64(0), np.cumsum(mix(code) * up))
    form, literal, gaps, slots = sums(texts.code), sums(words.code), sums(between), np.append(0, np.cumsum(texts.slot))
    for size in sizes:
        k = np.flatnonzero(texts.opening[: max(0, n - size + 1)] & texts.opening[size:])
        k = k[words.doc[k] == words.doc[k + size - 1]]
        bare = slots[k + size] - slots[k] == size
        code = np.where(bare, literal[k + size] - literal[k], form[k + size] - form[k]) * down[k]
        code = mix(code + mix((gaps[k + size] - gaps[k + 1]) * down[k] + np.uint64(size)))
        use = slice(None) if wanted is None else wanted[(code >> np.uint64(64 - FILTER_BITS)).astype(np.int64)]
        for at, found in zip(k[use].tolist(), code[use].view(np.int64).tolist()):
            row = int(words.doc[at])
            out.append((row, at - int(words.first[row]), found, texts.values(at, size), size))
    return out


def _item_windows(column: pa.Array) -> list[Window]:
    """Windows of benchmark items; an item without any is one window as a whole."""
    texts = canonical(column)
    found = template_windows(texts)
    lengths = np.diff(texts.words.first)
    lengths[[row for row, *_ in found]] = 0
    whole = whole_sentences(texts, np.unique(lengths[lengths > 0]).tolist())
    return found + [w for w in whole if w[4] == lengths[w[0]]]


def _windows(rows: DataFrame, find: Callable[[pa.Array], list[Window]]) -> DataFrame:
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = find(batch.column(1))
        ids = batch.column(0).take(pa.array([w[0] for w in found], pa.int64()))
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int32())
        columns = [pa.array([w[k] for w in found], kind) for k, kind in enumerate(kinds, 1)]
        return pa.record_batch([ids, *columns], names=["id", "at", "code", "slots", "size"])

    return map_batches(rows, work, "id long, at long, code long, slots array<string>, size int")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Benchmark items that occur in documents, also with other numbers, units or names.

    Returns a row per document and item: ``id_column``, ``item_column``,
    ``share`` (of the item's windows found: at least ``SHARE``, or ``RUN`` of
    them in a row) and ``altered`` (some value differs). Null and empty texts
    match nothing; repeated rows change nothing; other columns are ignored.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text).cast("string").alias("text"))
    known = settled(_windows(items, _item_windows).distinct(), "item-windows")
    # Documents drop windows that no item can have before anything is joined; the filter's size is fixed.
    wanted = np.zeros(1 << FILTER_BITS, bool)
    leading = known.select(F.shiftrightunsigned("code", 64 - FILTER_BITS).alias("slot")).distinct()
    wanted[leading.toArrow()["slot"].to_numpy()] = True
    sizes = sorted(r["size"] for r in known.where("size > 0").select("size").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def find(column: pa.Array) -> list[Window]:
        texts = canonical(column)
        return template_windows(texts, shared.value) + (whole_sentences(texts, sizes, shared.value) if sizes else [])

    found = _windows(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")), find).drop("size")

    counted = known.groupBy(F.col("id").alias("item")).agg(F.count_distinct("at").alias("windows"))
    item = known.select(F.col("id").alias("item"), F.col("at").alias("item_at"), "code", F.col("slots").alias("item_slots")).join(counted, "item")
    matched = found.join(broadcast_if_small(item), "code").withColumn("shift", F.col("at") - F.col("item_at"))
    values = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots"))))
    aligned = matched.groupBy("id", "item", "windows", "shift").agg(F.collect_set("item_at").alias("places"), values.alias("pairs"))
    consistent = aligned.where(F.size("pairs") == F.size(F.array_distinct("pairs.item_slots")))
    altered = F.exists("pairs", lambda p: p["item_slots"] != p["slots"])
    share = F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.col("windows")
    in_a_row = lambda places: F.exists(F.transform(places, lambda at, k: F.get(places, k + RUN - 1) == at + RUN - 1), lambda x: F.coalesce(x, F.lit(False)))
    long = F.max(let(F.sort_array("places"), in_a_row)).alias("long")
    result = consistent.groupBy("id", "item", "windows").agg(share.alias("share"), F.max(altered).alias("altered"), long)
    result = result.where((F.col("share") >= SHARE) | F.col("long"))
    return result.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "share", "altered")
