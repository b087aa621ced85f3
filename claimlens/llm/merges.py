"""Byte-pair encoding as a transducer with bounded lookahead, and incremental decoding.

Merges run in the order of the merge list, so text that follows can still change
the last tokens of what has been read, but only so far back: each change needs
a later merge than the one before it. :func:`lookahead` takes the farthest such
chain from the merge list. Tokens that end before it are final, so a word of
any length is encoded window by window and memory does not grow with it.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tokens import TextEncoder, tokenizer_definition
from claimlens.llm.words import text_bytes

WINDOW = 1 << 12  # symbols read beyond the lookahead before tokens are emitted
SLICE = 1 << 22  # text bytes encoded at once

# Characters that Unicode versions agree on: composed, and with a fixed class and lower case.
_PLAIN = regex.compile(r"[\t-\r -~¡-ɏ]*")

Merge = tuple[str, str]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def lookahead(merges: list[Merge], length=len) -> int:
    """Symbols before the end of a text beyond which no token depends on what follows.

    A merge that reaches over the end moves the first uncertain place to the
    start of its left part. Only a later merge whose right part begins with
    that left part can move it on, so the farthest move is found from the last
    merge to the first.
    """
    begins: dict[str, set[str]] = {}
    for left, right in merges:
        begins.setdefault(left + right, {left + right}).update(begins.get(left, {left}))
    reach: dict[str, int] = {}
    for left, right in reversed(merges):
        moved = length(left) + reach.get(left, 0)
        for start in begins.get(right, {right}):
            reach[start] = max(reach.get(start, 0), moved)
    return max(reach.values(), default=0)


class MergeList:
    """A vocabulary with its merges, applied to many words at once."""

    def __init__(self, definition: dict):
        model = definition["model"]
        if model["type"] != "BPE" or model.get("dropout") or model.get("byte_fallback") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair merges are supported")
        self.vocab: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made: set[str] = set()
        for left, right in merges:
            if not all(len(part.removesuffix(self.suffix)) == 1 or part in made for part in (left, right)):
                raise ValueError("a merge comes before its parts")
            made.add(left + right)
        self.lookahead = lookahead(merges, lambda part: len(part.removesuffix(self.suffix)))
        self.width = max(self.vocab.values()) + 1
        pairs = np.array([self.vocab[a] * self.width + self.vocab[b] for a, b in merges], np.int64)
        results = np.array([self.vocab[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks, self.results = np.append(pairs[order], -1), np.append(order, len(merges)), results
        self.characters = np.array([[self.vocab.get(chr(c) + end, -1) for c in range(0x200)] for end in ("", self.suffix)], np.int64)
        self.size = np.ones(self.width, np.int64)
        for token, at in self.vocab.items():
            self.size[at] = len(token.removesuffix(self.suffix))

    def symbols(self, words: list[str], ends: bool = True) -> np.ndarray:
        """Ids of all characters of some words; the last one of a whole word carries the end-of-word mark."""
        ids = self.characters[0][np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        if ends and self.suffix:
            last = np.cumsum([len(word) for word in words], dtype=np.int64) - 1
            ids[last] = self.characters[1][np.array([ord(word[-1]) for word in words], np.int64)]
        return ids

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges. ``word`` numbers the word of each symbol, ascending; words never merge with each other."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = np.append(np.where(word[1:] == word[:-1], symbols[:-1] * self.width + symbols[1:], -2), -2)
            at = np.searchsorted(self.pairs[:-1], pair)
            rank = np.where(self.pairs[at] == pair, self.ranks[at], len(self.results))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            first = np.minimum.reduceat(rank, starts)
            live = np.repeat(first < len(self.results), sizes)
            done.append((symbols[~live], word[~live]))
            hit = live & (rank == np.repeat(first, sizes))
            # Of overlapping pairs (the same symbol three times or more) every other one merges, from the left.
            places = np.flatnonzero(hit)
            runs = np.flatnonzero(np.append(True, np.diff(places) > 1)) if len(places) else places
            odd = (np.arange(len(places)) - np.repeat(runs, np.diff(np.append(runs, len(places))))) % 2 == 1
            places = places[~odd]
            symbols = symbols.copy()
            symbols[places] = self.results[rank[places]]
            live[places + 1] = False
            symbols, word = symbols[live], word[live]
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def stream(self, word: str) -> Iterator[np.ndarray]:
        """Tokens of one word in parts, each given out once no later character can change it."""
        held, at = np.zeros(0, np.int64), 0
        while at < len(word):
            end = min(len(word), at + WINDOW + self.lookahead)
            held = np.append(held, self.symbols([word[at:end]], ends=end == len(word)))
            at = end
            tokens, _ = self.merge(held, np.zeros(len(held), np.int64))
            if at < len(word):
                tokens = tokens[: np.searchsorted(np.cumsum(self.size[tokens]), len(held) - self.lookahead, side="right")]
                held = held[self.size[tokens].sum() :]
            yield tokens

    def encode(self, words: list[str]) -> list[list[int]]:
        """Token ids of every word (in byte symbols)."""
        sizes = np.array([len(word) for word in words], np.int64)
        long = np.flatnonzero(sizes > 2 * WINDOW + self.lookahead).tolist()
        sizes[long] = 0
        short = [word for word, size in zip(words, sizes.tolist()) if size]
        tokens, number = self.merge(self.symbols(short), np.repeat(np.arange(len(words)), sizes))
        cuts, flat = np.searchsorted(number, np.arange(len(words) + 1)).tolist(), tokens.tolist()
        found = [flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for k in long:
            found[k] = np.concatenate(list(self.stream(words[k]))).tolist()
        return found


class MergeEncoder(TextEncoder):
    """Encodes text with a :class:`MergeList`; only the splitting of unusual text is left to the library."""

    def __init__(self, definition: str):
        super().__init__(definition)
        parsed = json.loads(definition)
        self.merges, self.bytes = MergeList(parsed), str.maketrans({chr(b): s for b, s in enumerate(byte_symbols())})
        self.split = self._plain_split(parsed) if self.folds else None
        self.words: dict[str, list[int]] = {}

    def _plain_split(self, definition: dict) -> regex.Pattern | None:
        """The definition's own word pattern, if words are what it matches in lower-case text."""
        steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
        if [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"] and steps[0]["behavior"] == "Removed" and "Regex" in steps[0]["pattern"]:
            return regex.compile(steps[0]["pattern"]["Regex"])
        return None

    def _words_of(self, unit: str) -> list[str]:
        if self.split and _PLAIN.fullmatch(unit):
            found = self.split.findall(unit.lower())
            return found if unit.isascii() else [w.encode().decode("latin-1").translate(self.bytes) for w in found]
        if self.tokenizer.normalizer:
            unit = self.tokenizer.normalizer.normalize_str(unit)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(unit)]

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        words = [[] if unit in self.added else self._words_of(unit) for unit in units]
        new = list({word for some in words for word in some if word not in self.words})
        if len(self.words) + len(new) > 1_000_000:
            self.words, new = {}, list({word for some in words for word in some})
        self.words.update(zip(new, self.merges.encode(new)))
        known = self.words
        return [[self.added[unit]] if unit in self.added else [i for word in some for i in known[word]] for unit, some in zip(units, words)]


class TextDecoder:
    """Turns token ids back into text as they arrive.

    A byte-level definition's tokens are bytes: a character split between
    tokens waits for its last byte, and bytes that are no text become U+FFFD.
    Tokens of a definition without a decoder are joined by spaces.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        tokens = {**{at: t for t, at in parsed["model"]["vocab"].items()}, **{t["id"]: t["content"] for t in parsed["added_tokens"]}}
        kind = (parsed["decoder"] or {}).get("type")
        if kind not in (None, "ByteLevel"):
            raise ValueError(f"no decoder of type {kind}")
        self.gap = b"" if kind else b" "
        back = {s: b for b, s in enumerate(byte_symbols())}
        as_bytes = lambda t: bytes(back[c] for c in t) if kind and all(c in back for c in t) else t.encode()
        texts = [as_bytes(tokens.get(i, "")) + self.gap for i in range(max(tokens) + 1)]
        self.texts = pa.array(texts, pa.large_binary())
        self.reset()

    def reset(self) -> None:
        self.state, self.late = codecs.getincrementaldecoder("utf-8")("replace"), False

    def feed(self, ids: np.ndarray) -> str:
        """Text that is certain once ``ids`` have been read."""
        return self.feed_bytes(b"".join(self.texts.take(pa.array(ids)).to_pylist()))

    def feed_bytes(self, read: bytes) -> str:
        """As :meth:`feed`, for the bytes of the next tokens."""
        if self.gap and read:
            # The last token's gap is text only if another token follows.
            read, self.late = (self.gap if self.late else b"") + read[: -len(self.gap)], True
        return self.state.decode(read)

    def finish(self) -> str:
        """What is left at the end, after which another text can begin."""
        left = self.state.decode(b"", final=True)
        self.reset()
        return left


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """Texts of all ``ids`` in one buffer, and where each begins."""
    taken = table.take(pa.array(ids))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[taken.offset : taken.offset + len(taken) + 1]
    return memoryview(taken.buffers()[2] or b""), offsets


_workers: dict[str, tuple[MergeEncoder, TextDecoder, pa.Array]] = {}


def _worker(definition: str) -> tuple[MergeEncoder, TextDecoder, pa.Array]:
    if definition not in _workers:
        decoder = TextDecoder(definition)
        numbers = pa.array([b"%d " % i for i in range(len(decoder.texts))], pa.large_binary())
        _workers[definition] = MergeEncoder(definition), decoder, numbers
    return _workers[definition]


def encoded_parts(encoder: TextEncoder, column: pa.Array) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Every text as parts of ids: row, ids, and whether the text ends there.

    Texts are read in slices of ``SLICE`` bytes; longer ones are cut before
    white space, where no token can cross.
    """
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE, side="right")) - 1)
        if last > row + 1 or offsets[last] - offsets[row] <= SLICE:
            ids, first = encoder.encode(column[row:last], 0)
            for k in range(last - row):
                yield row + k, ids[first[k] : first[k + 1] - 1], True
        else:
            a, b = int(offsets[row]), int(offsets[last])
            while a < b:
                end = encoder.safe_cut(data[a:b], SLICE) + a
                text = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, end - a])), pa.py_buffer(np.ascontiguousarray(data[a:end])))
                yield row, encoder.encode(text, 0)[0][:-1], end == b
                a = end
        row = last


def round_trips(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, decode it again, and return a digest of both.

    Returns ``id_column`` (integer), ``n_tokens``, ``ids_sha256`` (of the decimal
    ids with a space between them) and ``decoded_sha256`` (of the decoded text).
    A null text is empty: no tokens, digests of nothing. Repeated rows give a
    row each, an empty table gives none; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_path))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder, numbers = _worker(definition.value)
        for batch in batches:
            rows, n, written, read = [], 0, hashlib.sha256(), hashlib.sha256()
            for _, ids, ends in encoded_parts(encoder, batch.column(1)):
                if len(ids):
                    listed, _ = _joined(numbers, ids)
                    written.update(b" " if n else b"")
                    written.update(listed[:-1])
                    text, _ = _joined(decoder.texts, ids)
                    read.update(decoder.feed_bytes(bytes(text)).encode())
                    n += len(ids)
                if ends:
                    read.update(decoder.finish().encode())
                    rows.append((n, written.hexdigest(), read.hexdigest()))
                    n, written, read = 0, hashlib.sha256(), hashlib.sha256()
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))] if rows else [pa.array([], k) for k in (pa.int64(), pa.string(), pa.string())]
            yield pa.record_batch([batch.column(0), *columns], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    done = source.mapInArrow(work, "id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return done.withColumnRenamed("id", id_column)
