"""Remove byte strings that repeat anywhere in the corpus, found by anchored hashes.

A string of ``LENGTH`` bytes is named by a hash, its rank.  Each task makes the ranks of its own texts:
those of short strings are paired with the ranks at growing offsets, which names strings of twice
the length.  Spark groups the named positions to tell repeated from unique ones, in three rounds
of ever finer runs of positions.  Only runs that are still undecided go on.

To keep the first round small, it holds one position in about 140: each string of ``LENGTH`` bytes
is entered under the smallest of the ``ANCHOR``-byte ranks inside it, its anchor.  Equal strings have
equal anchors at equal distance, so strings with a unique anchor are unique.  Neighbouring
strings with the same anchor are judged together as long as they all repeat or are all unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from .storage import read_table, staged

ship_by_value(__name__)

LENGTH = 400
ANCHOR = 128
#: Strings that are judged together in the second round.
CELL = 16
#: Positions of a text that are ranked at once.
CHUNK = 1 << 20
_DRAWN = np.random.default_rng(11).integers(0, 1 << 62, (2, 272), dtype=np.uint64)
_BYTES, _FACTORS = _DRAWN[:, :256] * np.uint64(4) + np.uint64(1), _DRAWN[:, 256:] * np.uint64(4) + np.uint64(3)
PLACES = "text_key binary, start int, n int, anchor int, part long, whole long"


class Ranks:
    """Names of the strings of a text: ``of(start, length)`` for 256 to 768 bytes."""

    def __init__(self, text: np.ndarray, draw: int = 0):
        rank, length = _BYTES[draw][text], 1
        for factor in _FACTORS[draw][:8]:
            if length == ANCHOR:
                self.short = rank
            longer = rank[:-length] * factor
            longer += rank[length:]
            rank, length = longer, 2 * length
        self.long, self.factors = rank, _FACTORS[draw][8:]

    def of(self, start, length) -> np.ndarray:
        """Three overlapping strings of 256 bytes name the one that they cover, together with its length:
        in a line of dashes, longer and shorter strings are covered by equal ones."""
        spare = length - 256
        name = (self.long[start] + spare.astype(np.uint64)) * self.factors[0] + self.long[start + spare // 2]
        name ^= name >> np.uint64(32)
        name = name * self.factors[1] + self.long[start + spare]
        name ^= name >> np.uint64(29)
        return (name * self.factors[2]).view(np.int64)


def _anchors(short: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes, the place of its anchor: the leftmost of its smallest ranks."""
    bits, width = np.uint64(21), LENGTH - ANCHOR + 1
    best = short >> bits << bits
    best |= np.arange(len(short), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if span < width:
        best = np.minimum(best[: span - width], best[width - span :])
    return (best & np.uint64((1 << 21) - 1)).astype(np.int64)


def anchored_places(text: bytes) -> list[np.ndarray]:
    """Columns start, n, anchor, part, whole: runs of ``n`` strings with the same anchor, the
    rank of the anchor, and the rank of all that the run covers."""
    data, found = np.frombuffer(text, np.uint8), []
    for base in range(0, len(data) - LENGTH + 1, CHUNK):
        ranks = Ranks(data[base : base + CHUNK + LENGTH - 1])
        anchor = _anchors(ranks.short)
        start = np.flatnonzero(np.diff(anchor, prepend=-1))
        n = np.diff(np.append(start, len(anchor)))
        at = anchor[start]
        found.append([start + base, n, at + base, ranks.short[at].view(np.int64), ranks.of(start, n - 1 + LENGTH)])
    return [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 5


def cells_of(text: bytes, start: np.ndarray, n: np.ndarray, anchor: np.ndarray) -> list[np.ndarray]:
    """The same columns for cells of up to ``CELL`` strings, laid out from the anchor, which
    cover the given runs; ``part`` names what all strings of a cell share."""
    base, strings = max(0, int(start.min()) - CELL), len(text) - LENGTH + 1
    ranks = Ranks(np.frombuffer(text, np.uint8)[base : int((start + n).max()) + CELL + LENGTH])
    first, last = (anchor - start - n + 1) // CELL, (anchor - start) // CELL
    count = last - first + 1
    cell = np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum())
    anchor = np.repeat(anchor, count)
    end = anchor - CELL * cell
    # Cells at the edge of a text are cut short, but what their strings share is not.
    low, high = np.maximum(0, end - CELL + 1), np.minimum(strings - 1, end)
    once = np.unique(low * (2 * CELL) + high - low, return_index=True)[1]  # runs can meet in a cell
    low, high, end, anchor = low[once], high[once], end[once], anchor[once]
    return [low, high - low + 1, anchor, ranks.of(end - base, np.full(len(end), LENGTH - CELL + 1)), ranks.of(low - base, high - low + LENGTH)]


def strings_of(text: bytes, start: np.ndarray, n: np.ndarray, anchor: np.ndarray) -> list[np.ndarray]:
    """The same columns for single strings, with two independent ranks of each."""
    base, data = int(start.min()), np.frombuffer(text, np.uint8)
    data = data[base : int((start + n).max()) + LENGTH - 1]
    at = np.unique(np.repeat(start - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum()))
    return [at, np.ones(len(at), np.int64), at, *(Ranks(data, draw).of(at - base, np.full(len(at), LENGTH)) for draw in (0, 1))]


def _place_batch(rows) -> pa.RecordBatch:
    keys, columns = [k for k, _ in rows], [np.concatenate(c) for c in zip(*(c for _, c in rows))] or [np.zeros(0)] * 5
    index = np.repeat(np.arange(len(keys)), [len(c[0]) for _, c in rows]).astype(np.int32)
    names = [f.split()[0] for f in PLACES.split(", ")]
    types = [pa.int32()] * 3 + [pa.int64()] * 2
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()).take(pa.array(index)), *(pa.array(c, t) for c, t in zip(columns, types))], names)


def _scan_texts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            yield _place_batch([(k.as_py(), anchored_places(t.as_py())) for k, t in zip(part.column(0), part.column(1).cast(pa.binary()))])


def _scan_open(divide):
    def scan(batches):
        for batch in batches:
            rows = []
            for key, text, runs in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
                fields = runs.values.flatten()
                rows.append((key.as_py(), divide(text.as_py(), *(f.to_numpy().astype(np.int64) for f in fields))))
                if len(rows) == 256:
                    yield _place_batch(rows)
                    rows = []
            yield _place_batch(rows)

    return scan


def _judge(places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs all of whose strings repeat, staged; and one run for each different ``whole`` wherever some
    share their ``part`` but not their ``whole``, as only a closer look can tell these."""
    run = F.struct("text_key", "start", "n", "anchor")
    kinds = places.groupBy("part", "whole").agg(F.count("*").alias("times"), F.min(run).alias("run"))
    mixed = kinds.groupBy("part").agg(F.count("*").alias("kinds")).where("kinds > 1")
    # Staged, so that Spark can split the places of a very frequent string when it joins them.
    frequent = staged(kinds.where("times > 1").select("part", "whole"))
    repeated = places.join(frequent, ["part", "whole"])
    return staged(repeated.select("text_key", "start", "n").distinct()), kinds.join(mixed, "part", "left_semi").select("run.*")


def _look_closer(texts: DataFrame, runs: DataFrame, divide) -> DataFrame:
    grouped = staged(runs.groupBy("text_key").agg(F.collect_list(F.struct("start", "n", "anchor")).alias("runs")))
    chosen = texts.join(grouped, "text_key").groupBy("text_key").agg(F.first("text").alias("text"), F.first("runs").alias("runs"))
    return staged(chosen.mapInArrow(_scan_open(divide), PLACES))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """``(text_key, start, n)``: the strings of ``LENGTH`` bytes at ``start`` and the ``n - 1`` places
    after it each occur somewhere else in ``texts(text_key, text)`` too."""
    places = staged(texts.mapInArrow(_scan_texts, PLACES))
    runs, mixed = _judge(places)
    cells = _look_closer(texts, mixed, cells_of)
    more, mixed = _judge(cells)
    strings = _look_closer(texts, mixed, strings_of)
    return runs.unionByName(more).unionByName(_judge(strings)[0])


def _cut(text: bytes, runs: list[dict]) -> tuple[bytes, int, int]:
    """What is left of ``text``, the bytes removed, and the number of removed spans."""
    kept, end, removed, spans = [], 0, 0, 0
    for start, stop in sorted((r["start"], r["start"] + r["n"] - 1 + LENGTH) for r in runs):
        if start > end or not spans:
            kept.append(text[end:start])
            spans += 1
            end = start
        if stop > end:
            removed, end = removed + stop - end, stop
    return b"".join([*kept, text[end:]]), removed, spans


def _scan_cuts(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            texts, runs = part.column(part.num_columns - 2).cast(pa.binary()), part.column(part.num_columns - 1)
            rows = [_cut(t.as_py(), r.as_py() or []) for t, r in zip(texts, runs)]
            own = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*part.columns[:-2], *own], [*part.schema.names[:-2], "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the text replaced by ``kept``, its bytes outside all strings of ``LENGTH``
    bytes that also start anywhere else, and with ``n_removed`` and ``n_spans``.

    Strings are judged on the input, the same document included; overlapping ones count.
    Null texts are empty, texts shorter than ``LENGTH`` stay whole, and every copy of a repeated
    row loses all that such strings cover.  Columns of ``docs`` with one of the three names are
    replaced.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.select(F.unhex(F.md5("text")).alias("text_key"), "text")
    runs = repeated_runs(texts.where(F.octet_length("text") >= LENGTH))
    runs = runs.groupBy("text_key").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    rest = [c for c in docs.columns if c not in ("text", "kept", "n_removed", "n_spans")]
    numbered = [f"c{i}" for i in range(len(rest))]  # plain names, which clash with none used here
    whole = docs.select(*(F.col(f"`{c}`").alias(n) for c, n in zip(rest, numbered)), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    joined = whole.withColumn("text_key", F.unhex(F.md5("text"))).join(runs, "text_key", "left").select(*numbered, "text", "runs")
    fields = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in joined.schema.fields[:-2]), "kept binary, n_removed long, n_spans long"])
    return joined.mapInArrow(_scan_cuts, fields).toDF(*rest, "kept", "n_removed", "n_spans")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its size, what was removed as repeated, and a digest of the rest."""
    cut = without_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    n_bytes = (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes")
    return cut.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
