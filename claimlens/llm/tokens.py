"""Token ids of whole text columns, with each distinct word encoded once.

Byte-pair tokenizers split a text before white space, so the ids of a text are
those of its units: white space and the word behind it. Units are found in the
column's bytes, and only units that a worker has not met yet are given to the
``tokenizers`` library. Added tokens of a definition, such as an end-of-text mark,
are units of their own wherever they stand in a text.
"""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa

from claimlens.llm.words import SPACE, text_bytes

# Units that a worker keeps (the first it meets, so the common ones) and text bytes it works on at once.
KNOWN_UNITS = 900_000
SLICE_BYTES = 1 << 23
ENCODED_AT_ONCE = 20_000
JOINED = 100  # units that the library reads as one text, with an added token between them

_ASCII_WORD = np.zeros(256, bool)
_ASCII_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[33:127] = ~_ASCII_WORD[33:127]

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_encoders: dict[str, TextEncoder] = {}


def tokenizer_definition(path: str) -> str:
    """The text of a tokenizer file, to ship to tasks (executors need not see the file)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(definition: str) -> TextEncoder:
    """This worker's encoder of a tokenizer definition, with the units it knows."""
    if definition not in _encoders:
        _encoders[definition] = TextEncoder(definition)
    return _encoders[definition]


class TextEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.added = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        probe = " ABCDEFGHIJKLM  NOPQRSTUVWXYZ "
        self.folds = self._ids(probe) == self._ids("abcdefghijklm") + self._ids("nopqrstuvwxyz")
        self.known: dict[str, int] = {}
        self.ids, self.start = np.zeros(1 << 16, np.uint32), np.zeros(1, np.int64)

    def _learn(self, units: list[str]) -> None:
        for k in range(0, len(units), ENCODED_AT_ONCE):
            some = units[k : k + ENCODED_AT_ONCE]
            found = self._encode_units(some)
            end = self.start[-1] + np.cumsum([len(ids) for ids in found])
            if end[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros(max(int(end[-1]), len(self.ids)), np.uint32)])
            self.ids[self.start[-1] : end[-1]] = list(chain.from_iterable(found))
            self.known.update(zip(some, range(len(self.start) - 1, len(self.start) - 1 + len(some))))
            self.start = np.concatenate([self.start, end])

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_units(self, units: list[str]) -> list[list[int]]:
        """Ids of every unit. Texts on both sides of an added token are encoded apart, so one text holds many units."""
        mark = next((text for text, at in self.added.items() if text not in units and self._ids(f"a{text}a") == [*self._ids("a"), at, *self._ids("a")]), None)
        if mark is None:
            return [e.ids for e in self.tokenizer.encode_batch_fast(units, add_special_tokens=False)]
        joined = [mark.join(units[k : k + JOINED]) + mark for k in range(0, len(units), JOINED)]
        ids = np.fromiter(chain.from_iterable(e.ids for e in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)), np.int64)
        ends = np.flatnonzero(ids == self.added[mark])
        flat = ids.tolist()
        return [flat[a:b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]

    def _places(self, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Byte ranges of added tokens, none of which spans two texts."""
        text, found = data.tobytes(), []
        for token in self.added:
            mark, at = token.encode(), -1
            while (at := text.find(mark, at + 1)) >= 0:
                if np.searchsorted(offsets, at, side="right") == np.searchsorted(offsets, at + len(mark), side="left"):
                    found.append((at, at + len(mark)))
        return found

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Where units begin: at white space after other text, and at ASCII marks after a letter or digit."""
        space = SPACE[data]
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        cut[1:] |= _MARK[data[1:]] & _ASCII_WORD[data[:-1]]
        # White space beyond ASCII joins the white space after it, so no unit starts there.
        wide = np.flatnonzero(cut & np.append(False, data[:-1] >= 0x80)) if len(data) else np.zeros(0, np.int64)
        a, b, c = (data[np.maximum(wide - k, 0)] for k in (3, 2, 1))
        two, three = (b == 0xC2) & ((c == 0x85) | (c == 0xA0)), (a >= 0xE1) & (a <= 0xE3) & ((b == 0x9A) | (b == 0x80) | (b == 0x81))
        cut[wide[two | three]] = False
        return cut

    def safe_cut(self, data: np.ndarray, size: int) -> int:
        """Where to cut a long text: before white space within ``size`` bytes if there is any, else later."""
        while size < len(data):
            places = np.flatnonzero(self._cuts(data[:size]) & SPACE[data[:size]])
            if len(places) and places[-1]:
                return int(places[-1])
            size *= 2
        return len(data)

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, and the offset of each text in them; null is empty."""
        data, offsets = text_bytes(column)
        ids, first, row = [np.zeros(0, np.uint32)], [np.zeros(1, np.int64)], 0
        while row < len(offsets) - 1:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            some, starts = self._encode(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], end_id)
            ids.append(some)
            first.append(starts[1:] + first[-1][-1])
            row = end
        return np.concatenate(ids), np.concatenate(first)

    def _encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        n = len(offsets) - 1
        cut = self._cuts(data)
        added = self._places(data, offsets)
        for a, b in added:
            cut[a:b] = False
            cut[a] = True
            cut[b : b + 1] = True
        cut[offsets[:-1][np.diff(offsets) > 0]] = True
        begin = np.flatnonzero(cut)
        edges = np.append(begin, len(data)).astype(np.int64)
        if self.folds:
            folded = _LOWER[data]
            # Lower case must not turn ordinary text into an added token.
            data = folded if self._places(folded, offsets) == added else data
            ink = ~SPACE[data]
            edges, data = np.append(0, np.cumsum(ink))[edges], data[ink]
        units = pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))).dictionary_encode()
        words = units.dictionary.to_pylist()
        kept = len(self.known)
        place = list(map(self.known.get, words))
        if new := [word for word, at in zip(words, place) if at is None]:
            self._learn(new)
            place = list(map(self.known.__getitem__, words))
        place = np.array(place, np.int64)
        unit = place[units.indices.to_numpy()] if len(begin) else np.zeros(0, np.int64)
        size = np.diff(self.start)[unit]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.start[unit] - ends[:-1], size) + np.arange(ends[-1])]
        if kept + len(new) > KNOWN_UNITS:
            for word in new:
                del self.known[word]
            self.start = self.start[: kept + 1]
        first = ends[np.searchsorted(begin, offsets)] + np.arange(n + 1)
        out = np.full(len(ids) + n, end_id, np.uint32)
        inner = np.ones(len(out), bool)
        inner[first[1:] - 1] = False
        out[inner] = ids
        return out, first
