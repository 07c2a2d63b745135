"""Find passages of a benchmark in documents, allowing for a few edits.

The q-gram lemma: if a document holds an item of ``n`` bytes with at most ``e`` edits, the two
share at least ``n + 1 - q * (e + 1)`` q-grams, whose diagonals (place in the document less place
in the item) lie within ``e`` of each other.  Shared q-grams are counted in overlapping bands
of diagonals, bands that reach this bound are kept, and a banded alignment verifies them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from .storage import read_table, unused_name

ship_by_value(__name__)

Q = 10
#: Edits allowed for each byte of an item.
EDIT_RATE = 0.06
#: The benchmark is matched in parts of at most this many bytes, so that the index each task
#: holds stays small however large the benchmark is.
PART_BYTES = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 20
#: Numbers for the bands of each item.
_BANDS = 1 << 40
#: Shared q-grams that are counted at once, which bounds memory for texts that repeat themselves.
_COUNTED_AT_ONCE = 1 << 20
#: Lower case for A-Z, and one kind of white space.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def _grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit value for the q-gram at each place of ``text``."""
    n = len(text) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    raw = text.tobytes()
    first = np.empty(n, np.uint64)
    for k in range(min(8, n)):
        part = np.frombuffer(raw, "<u8", (n + 7 - k) // 8 if n + 7 - k >= 8 else 0, k) if len(raw) >= k + 8 else np.zeros(0, np.uint64)
        own = first[k::8]
        own[:] = part[: len(own)]
    first *= _MIX
    rest = text[8 : 8 + n].astype(np.uint64)
    rest <<= np.uint64(8)
    rest |= text[9 : 9 + n]
    first ^= first >> np.uint64(31)
    first += rest
    first *= _MIX
    return first


def edit_budget(n: int) -> int:
    """Edits allowed in an item of ``n`` bytes: its share, or fewer where the bound on shared
    q-grams would not be positive."""
    return max(0, min(int(n * EDIT_RATE), n // Q - 1))


def banded_alignment(item: np.ndarray, text: np.ndarray, low: int, high: int, most: int) -> tuple[int, int, int] | None:
    """Best place of ``item`` in ``text`` with at most ``most`` edits, over alignments whose
    diagonals lie in ``low..high``: ``(edits, start, end)``, or None."""
    n, width, far = len(item), high - low + 1, 1 << 20
    if (at := text.tobytes().find(item.tobytes(), max(0, low), max(0, high + n))) >= 0:
        return 0, at, at + n  # a diagonal without edits
    places = np.arange(width)
    cost = np.zeros(width, np.int64)
    start = places + low
    outside = (start < 0) | (start > len(text))
    cost[outside] = far
    padded = np.concatenate([np.full(max(0, -low), 0, np.uint8), text, np.full(max(0, high + n - len(text)) + 1, 0, np.uint8)])
    shift = max(0, -low) + low
    for i, byte in enumerate(item):
        at = places + low + i  # the document byte that this diagonal pairs with item[i]
        moved = cost + (padded[shift + i : shift + i + width] != byte)
        moved[(at < 0) | (at >= len(text))] = far
        skipped = np.append(cost[1:] + 1, far)  # the item's byte is missing in the document
        take = skipped < moved
        start = np.where(take, np.append(start[1:], 0), start)
        moved = np.where(take, skipped, moved)
        from_left = np.minimum.accumulate(moved - places)  # extra document bytes
        best = from_left + places
        source = np.maximum.accumulate(np.where(moved - places == from_left, places, 0))
        start, cost = start[source], best
    ends = places + low + n
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, far)
    k = int(cost.argmin())
    return (int(cost[k]), int(start[k]), int(ends[k])) if cost[k] <= most else None


class Benchmark:
    """Q-gram index over folded items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        items = [(i, t) for i, t in items if t.strip()]
        self.ids = [i for i, _ in items]
        self.texts = [_FOLD[np.frombuffer(t, np.uint8)] for _, t in items]
        self.sizes = np.array([len(t) for t in self.texts], np.int64)
        self.edits = np.array([edit_budget(n) for n in self.sizes], np.int64)
        self.needed = self.sizes + 1 - Q * (self.edits + 1)
        grams = [_grams(t) for t in self.texts]
        # A q-gram that repeats at consecutive places, as in a ruled line, is one entry.
        firsts = [np.flatnonzero(np.append(True, g[1:] != g[:-1])[: len(g)]) for g in grams]
        lengths = [np.diff(np.append(f, len(g))) for f, g in zip(firsts, grams)]
        values = np.concatenate([*(g[f] for g, f in zip(grams, firsts)), np.zeros(0, np.uint64)])
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.item = np.repeat(np.arange(len(items)), [len(f) for f in firsts])[order]
        self.place = np.concatenate([*firsts, np.zeros(0, np.int64)])[order]
        self.length = np.concatenate([*lengths, np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[values >> np.uint64(64 - _FILTER_BITS)] = True
        self.least = max(1, int(self.needed[self.sizes >= Q].min(initial=1 << 30)))
        self.short = [(k, _whole_words(self.texts[k].tobytes())) for k, n in enumerate(self.sizes) if n < Q]

    def matches(self, text: bytes) -> list[tuple[int, int, int, int]]:
        """``(item_id, start, end, edits)`` of the items found in ``text``, in byte offsets."""
        folded = _FOLD[np.frombuffer(text, np.uint8)]
        found = []
        if self.short:
            raw = folded.tobytes()
            for k, pattern in self.short:
                found += [(self.ids[k], m.start(), m.start() + len(self.texts[k]), 0) for m in pattern.finditer(raw)]
        grams = _grams(folded)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - _FILTER_BITS)]) if len(self.values) else grams
        if len(at) < self.least:
            return found
        first, last = np.searchsorted(self.values, grams[at]), np.searchsorted(self.values, grams[at], "right")
        counts = last - first
        if np.count_nonzero(counts) < self.least:
            return found
        ends, keys, hits = np.cumsum(counts), [], []
        done = 0
        while done < len(at):
            upto = max(done + 1, int(np.searchsorted(ends, ends[done] - counts[done] + _COUNTED_AT_ONCE // 8, "right")))
            for k, n in self._bands(at[done:upto], first[done:upto], counts[done:upto]):
                keys.append(k)
                hits.append(n)
            done = upto
        bands, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, np.concatenate(hits))
        items, bands = bands // _BANDS, bands % _BANDS - _BANDS // 2
        enough = total >= self.needed[items]
        places: dict[int, list[tuple[int, int, int]]] = {}
        for k, b in zip(items[enough].tolist(), bands[enough].tolist()):
            e, n, own = int(self.edits[k]), int(self.sizes[k]), places.setdefault(k, [])
            low, high = b * (e + 1) - e, (b + 2) * (e + 1) + e
            if own and own[-1][0] == 0 and own[-1][1] <= low and high < own[-1][1] + n / 2:
                continue  # only the exact occurrence found last, or worse ones over it
            base = max(0, low)
            if place := banded_alignment(self.texts[k], folded[base : max(0, high + n)], low - base, high - base, e):
                own.append((place[0], place[1] + base, place[2] + base))
        return found + [(self.ids[k], s, t, e) for k, own in places.items() for e, s, t in _separate(own, int(self.sizes[k]))]

    def _bands(self, at: np.ndarray, first: np.ndarray, counts: np.ndarray):
        """Numbers of the bands of diagonals that q-grams at the places ``at`` fall into, with how many do.

        Band b of an item covers the diagonals from b * step to (b + 2) * step, of which any run of up
        to e + 1 diagonals lies in one band.
        """
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        item, high = self.item[entry], np.repeat(at, counts) - self.place[entry]
        step = self.edits[item] + 1
        lowest = (high - self.length[entry] + 1) // step - 1
        wide = high // step - lowest + 1
        ends, done = np.cumsum(wide), 0
        while done < len(wide):
            upto = max(done + 1, int(np.searchsorted(ends, ends[done] - wide[done] + _COUNTED_AT_ONCE, "right")))
            n = wide[done:upto]
            band = np.repeat(item[done:upto] * _BANDS + _BANDS // 2 + lowest[done:upto] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.unique(band, return_counts=True)
            done = upto


def _whole_words(item: bytes) -> re.Pattern:
    """Finds a short item where no word goes on at either end of it."""
    letter = rb"[0-9a-z\x80-\xff]"
    before = rb"(?<!%b)" % letter if re.match(letter, item) else b""
    after = rb"(?!%b)" % letter if re.match(letter, item[-1:]) else b""
    return re.compile(before + b"(?=" + re.escape(item) + after + b")")


def _separate(places: list[tuple[int, int, int]], size: int) -> list[tuple[int, int, int]]:
    """One place for each occurrence: of those that start within half an item, the one of fewest edits."""
    starts, kept = [], []
    for edits, start, end in sorted(set(places)):
        at = bisect_left(starts, start)
        if all(abs(start - other) >= size / 2 for other in starts[max(0, at - 1) : at + 1]):
            insort(starts, start)
            kept.append((edits, start, end))
    return kept


MATCHES = "doc_id long, item_id long, start long, end long, edits int"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, start, end, edits)`` for every benchmark text found in a document.

    Letter case A-Z and the kind of white space make no difference; ``start`` and ``end`` are
    offsets in the text's UTF-8 bytes.  Null and blank texts, of either table, match nothing.
    Repeated benchmark texts match once each.  Items under ``Q`` bytes match whole words without
    edits.  Of matches that start within half an item of each other, the one of fewest edits counts.
    """
    items = benchmark.where("text is not null and text <> ''").select(F.col("item_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, ceil(size / PART_BYTES))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        index = Benchmark([(r[0], bytes(r[1])) for r in rows])
        own = texts.mapInArrow(_match_scan(index), MATCHES)
        found = own if found is None else found.unionByName(own)
    return found


def _match_scan(index):
    def scan(batches):
        names = [f.split()[0] for f in MATCHES.split(", ")]
        types = [pa.int64()] * 4 + [pa.int32()]
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            rows = [(i.as_py(), *m) for i, t in zip(batch.column(0), texts) if t.is_valid for m in index.matches(t.as_py())]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return scan


def contaminated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in the documents."""
    return benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark text."""
    # Ids may be missing or repeated, but equal texts hold the same passages.
    key = unused_name(docs, "text_key")
    keyed = docs.withColumn(key, F.xxhash64("text"))
    found = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key)).distinct()
    return keyed.join(found, key, "left_anti").drop(key).select(*(f"`{c}`" for c in docs.columns))
