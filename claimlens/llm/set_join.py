"""Exact similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Candidates come from a partition of the token universe:

* Set sizes fall into bands. Linked sets of a band differ in at most ``d``
  tokens, so when tokens are hashed into ``d + 1`` segments, at least one
  segment is equal in both sets. Every set is indexed under the hash of each
  of its segments.
* A segment that holds no or one token says little and is common. A set leaves
  out such segments and makes up for each by one segment in which it tolerates
  one differing token: a few reserved segments of every band are also indexed
  under the hashes that remain when one token is deleted. The tolerances still
  add up to ``d + 1``, so no link is lost.
* Candidates are first compared by short parity bits, which never rule out a
  link, and those that remain by their full sets.

Equal sets are joined first and take part once. Sets that share a segment are
not compared all with all: each is compared with the first set of its segment,
linked sets become one component, and only sets that still lie in different
components are compared further: pair by pair under segments that few sets
share, and block by block under the others. There, every set first meets its
closest possible partner only, and what lies apart after that is compared in
full.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, exp, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.components import connected_components
from claimlens.llm.frames import broadcast_if_small, map_batches, settled
from claimlens.llm.words import mix, split_words, window_codes

BLOCK = 1024  # sets of a much-shared segment that are compared at once with as many others
PAIRED = 16  # sets of a segment that are still compared pair by pair
MIN_BUCKETS = 512  # of the parity bits of a small set


@dataclass(frozen=True)
class Band:
    """Set sizes ``low`` to ``high``; partners may be larger."""

    number: int
    low: int
    high: int
    segments: int
    reserved: int
    light: int  # a segment with so many tokens or fewer is left out where that is possible


class Bands:
    """Size bands for a threshold of ``percent`` / 100, made as sizes ask for them."""

    def __init__(self, percent: int, growth: float = 1.3):
        self.percent, self.growth = percent, growth
        self.bands: list[Band] = []

    def differing(self, total: int) -> int:
        """Most tokens in which linked sets of ``total`` tokens together can differ."""
        return total * (100 - self.percent) // (100 + self.percent)

    def _add(self) -> None:
        low = self.bands[-1].high + 1 if self.bands else 1
        reach = low * 100 // self.percent  # a band reaches its own partners, so a set lies in two bands at most
        high = max(int(low * self.growth), reach)
        segments = self.differing(high + high * 100 // self.percent) + 1
        held = (100 + self.percent) / (2 * (100 - self.percent))  # tokens in a segment, on average
        light = int(held > 8)
        left_out = segments * exp(-held) * (1 + held * light)  # expected, as tokens fall into segments at random
        self.bands.append(Band(len(self.bands), low, high, segments, min(segments, 1 + ceil(left_out + 3 * sqrt(left_out))), light))

    def of(self, size: int) -> list[Band]:
        """The band of a set's own size, and the one below if smaller partners lie there."""
        while not self.bands or self.bands[-1].high < size:
            self._add()
        k = next(i for i in range(len(self.bands) - 1, -1, -1) if self.bands[i].low <= size)
        below = k > 0 and self.bands[k - 1].high * 100 >= size * self.percent
        return [b for b in (self.bands[k - 1 : k + 1] if below else self.bands[k : k + 1]) if b.segments > 1]


def segment_codes(tokens: np.ndarray, band: Band) -> np.ndarray:
    """Index entries of a set (distinct token hashes) in one band."""
    m = band.segments
    segment = ((tokens >> np.uint64(32)) % np.uint64(m)).astype(np.int64)
    order = np.argsort(segment, kind="stable")
    values = mix(tokens[order])
    counts = np.bincount(segment, minlength=m)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    whole = sums[bounds[1:]] - sums[bounds[:-1]]
    salt = mix(np.arange(m, dtype=np.uint64) + np.uint64((band.number + 1) << 32))
    spare = counts[: band.reserved]
    if (counts <= band.light).sum() <= (spare > 1).sum():
        use = counts > band.light
        use[: band.reserved] = spare > 0
    else:
        use = np.ones(m, dtype=bool)
    parts = [mix(whole[use] ^ salt[use])]
    for j in np.flatnonzero(spare > 1):
        parts.append(mix((whole[j] - values[bounds[j] : bounds[j + 1]]) ^ salt[j]))
    return np.concatenate(parts)


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every text, A-Z read as a-z.

    A text with fewer words than a shingle has its whole word sequence as its
    one shingle; a text without words has none.
    """
    words = split_words(column, lower=True)
    windows = window_codes(words.code, size)
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(windows[a : b - size + 1]))
        else:
            out.append(window_codes(words.code[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out


def parity_bits(tokens: np.ndarray) -> bytes:
    """One bit per bucket of token hashes: whether the set has an odd number of tokens there.

    A token that only one of two sets has changes one bit, so two sets differ
    in at least as many tokens as their bits do. There are as many buckets as
    tokens or more, always a power of two; see :func:`folded`.
    """
    buckets = max(MIN_BUCKETS, 1 << (len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def folded(bits: np.ndarray, width: int) -> np.ndarray:
    """Parity bits (a row of bytes per set) as they would be with only ``width`` bytes of buckets."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, width), axis=1)


def _byte_rows(column: pa.Array, width: int) -> np.ndarray:
    """Values of a binary column, all of ``width`` bytes, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Set size, hashes of the whole set and parity bits of every document."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(1), size)
        whole = [[int(s.sum()), int(mix(s ^ np.uint64(len(s))).sum())] if len(s) else [0, 0] for s in sets]
        whole = np.array(whole, dtype=np.uint64).view(np.int64)
        bits = pa.array([parity_bits(s) for s in sets], pa.binary())
        columns = [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole[:, 0]), pa.array(whole[:, 1]), bits]
        return pa.record_batch(columns, names=["id", "size", "set_a", "set_b", "bits"])

    return map_batches(docs, work, "id long, size long, set_a long, set_b long, bits binary")


def _segments(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Index entries of every document, made from the text again so that they are never stored."""
    bands = Bands(percent)
    none = np.zeros(0, np.uint64)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        index = [np.concatenate([none, *(segment_codes(s, b) for b in bands.of(len(s)))]) if len(s) else none for s in shingle_sets(batch.column(1), size)]
        return pa.record_batch([batch.column(0), _lists(index)], names=["id", "index"])

    return map_batches(docs, work, "id long, index array<long>")


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose parity bits (``id``, ``size``, ``bits``) leave a link possible."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        total = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
        wide = np.stack([pc.binary_length(batch[c]).to_numpy() for c in ("bits_a", "bits_b")], axis=1)
        differing = np.zeros(len(total), np.int64)
        for widths in np.unique(wide, axis=0):
            rows = np.flatnonzero((wide == widths).all(axis=1))
            x, y = (folded(_byte_rows(batch[c].take(pa.array(rows)), int(w)), int(widths.min())) for c, w in zip(("bits_a", "bits_b"), widths))
            differing[rows] = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        possible = (total - differing) * (100 + percent) >= 2 * total * percent
        return batch.select(["a", "b"]).filter(pa.array(possible))

    side = lambda name: sketches.select(F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("bits").alias(f"bits_{name}"))
    # Bits are much wider than pairs: those of "b" stay where they are, and only heads' bits go to them.
    pairs = broadcast_if_small(pairs)
    heads = side("a").join(pairs.select("a").distinct(), "a", "left_semi")
    return map_batches(side("b").join(pairs, "b").join(heads, "a"), work, "a long, b long")


def _token_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """Shingle sets of the documents in ``wanted`` (``id``)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch.column(0), _lists(shingle_sets(batch.column(1), size))], names=["id", "tokens"])

    return map_batches(docs.join(wanted.distinct(), "id", "left_semi"), work, "id long, tokens array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` whose full shingle sets reach the threshold."""
    sets = settled(_token_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), size), "sets")
    shared, total = F.size(F.array_intersect("tokens_a", "tokens_b")), F.size("tokens_a") + F.size("tokens_b")
    heads = sets.join(broadcast_if_small(pairs.select(F.col("a").alias("id")).distinct()), "id", "left_semi")
    members = sets.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b")).join(broadcast_if_small(pairs), "b")
    compared = members.join(heads.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a")), "a")
    compared = compared.select("a", "b", shared.alias("shared"), total.alias("total"))
    return compared.where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b")


def possible_links(ids: np.ndarray, component: np.ndarray, sizes: np.ndarray, bits: list[bytes], percent: int, closest: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets in different components whose parity bits leave a link possible.

    With ``closest``, only the nearest such partner of every set. Differing
    bits of all pairs come from products of 0/1 matrices.
    """
    if component.min() == component.max():
        return ids[:0], ids[:0]
    width = min(map(len, bits))
    rows = np.stack([folded(np.frombuffer(b, np.uint8)[None], width)[0] for b in bits])
    both = np.zeros((len(ids), len(ids)), np.float32)
    for a in range(0, width, 512):
        part = np.unpackbits(rows[:, a : a + 512], axis=1).astype(np.float32)
        both += part @ part.T
    odd = both.diagonal()
    differing = odd[:, None] + odd[None, :] - 2 * both
    total = sizes[:, None] + sizes[None, :]
    possible = ((total - differing) * (100 + percent) >= 2 * total * percent) & (component[:, None] != component[None, :])
    if closest:
        x = np.flatnonzero(possible.any(axis=1))
        y = np.where(possible[x], differing[x] / total[x], np.inf).argmin(axis=1)
    else:
        x, y = np.nonzero(np.triu(possible))
    return np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y])


def _possible_in_blocks(placed: DataFrame, sketches: DataFrame, percent: int, closest: bool) -> DataFrame:
    """:func:`possible_links` under segments that many sets share (``code``, ``id``, ``component``, ``sets``).

    The sets of a segment are dealt into blocks, and every two blocks of a
    segment meet in one task.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids, component, sizes = (table[c].to_numpy() for c in ("id", "component", "size"))
        a, b = possible_links(ids, component, sizes, table["bits"].to_pylist(), percent, closest)
        return pa.table({"a": a, "b": b})

    blocks = F.ceil(F.col("sets") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = placed.withColumn("own", own).withColumn("met", F.explode(F.sequence(F.lit(0), blocks - 1)))
    dealt = dealt.select("code", "id", "component", F.least("own", "met").alias("x"), F.greatest("own", "met").alias("y"))
    found = dealt.join(sketches.select("id", "size", "bits"), "id").groupBy("code", "x", "y").applyInArrow(compare, "a long, b long")
    return found.distinct()


def _unsettled(shared: DataFrame, component: DataFrame) -> DataFrame:
    """Sets under segments (``code``, ``id``) that still hold several components, with the number of ``sets`` there.

    Of segments with the same sets, one stays.
    """
    label = component.select(F.col("node").alias("id"), "component")
    placed = shared.select("code", "id").join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
    held = placed.groupBy("code").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("sets"), F.bit_xor(F.xxhash64("id")).alias("members")
    )
    held = held.where("low < high").groupBy("sets", "members").agg(F.min("code").alias("code"))
    return settled(placed.join(held.select("code", "sets"), "code"), "unsettled-segments")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 3, percent: int = 90) -> DataFrame:
    """Set size and component of every document under the similarity join.

    Returns ``id_column``, ``n_shingles`` (distinct shingles of ``size`` words)
    and ``component_id``, the smallest id reachable over links (a Jaccard
    similarity of ``percent`` / 100 or more), the document itself included.
    Ids are distinct integers. A null, empty or blank text has no shingles and
    links with nothing. Other columns are ignored; an empty table gives an
    empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    indexed = settled(_sketched(docs, size), "set-sketches")
    same = ["size", "set_a", "set_b"]
    copies = indexed.where("size > 0").groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = settled(copies, "equal-sets")
    members = settled(indexed.join(copies, same, "left").select("id", "size", F.coalesce("first", "id").alias("first")), "members")
    repeats = members.where("first < id").select("id")
    # Dealt once by code: the grouping and the join below both read this one shuffle.
    distinct = docs.join(broadcast_if_small(repeats), "id", "left_anti")
    entries = _segments(distinct, size, percent).select("id", F.explode("index").alias("code")).repartition("code")
    heads = entries.groupBy("code").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    shared = settled(entries.join(heads.select("code", "head"), "code"), "shared-segments")

    nearest = shared.where("head < id").groupBy(F.col("id").alias("b")).agg(F.min("head").alias("a")).select("a", "b")
    links = settled(_linked(settled(_near(nearest, indexed, percent), "near-heads"), docs, size, percent), "head-links")
    component = connected_components(links)

    placed = _unsettled(shared, component)
    few, many = placed.where(F.col("sets") <= PAIRED), placed.where(F.col("sets") > PAIRED)
    other = few.select("code", F.col("id").alias("b"), F.col("component").alias("other"))
    pairs = few.withColumnRenamed("id", "a").join(other, "code").where("component <> other and a < b").select("a", "b").distinct()
    closest = settled(_possible_in_blocks(many, indexed, percent, closest=True), "closest-pairs")
    near = _near(pairs, indexed, percent).unionByName(closest).distinct()
    links = settled(links.unionByName(_linked(settled(near, "segment-pairs"), docs, size, percent)), "segment-links")
    component = connected_components(links)

    # Large groups have grown together by now; what may still join two components is listed in full. A set
    # without a closest partner had no possible partner at all, and components only grow, so it has none now.
    partnered = closest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    many = _unsettled(many.join(broadcast_if_small(partnered), "id", "left_semi"), component)
    rest = settled(_possible_in_blocks(many, indexed, percent, closest=False), "remaining-pairs")
    component = connected_components(links.unionByName(_linked(rest, docs, size, percent)))

    label = component.select(F.col("node").alias("first"), "component")
    return members.join(label, "first", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id")
    )
