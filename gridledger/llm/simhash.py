"""SimHash near-duplicate groups, with candidates pruned along a ring of segments."""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from .components import connected_components
from .storage import read_table, staged, unused_name

ship_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENTS = 5
#: Fingerprints that agree on a whole chain of segments are compared pair by pair up to
#: this many; larger sets are linked through shared midpoints instead.
PAIRWISE_UP_TO = 64


def fingerprint(text: bytes, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over the XXH64 values (seed 42) of all word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e + i for i, e in enumerate(accumulate(map(len, words)))]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_digest
    ones, n = np.zeros(64, np.int64), max(1, len(words) - width + 1)
    for at in range(0, n, 65536):
        last = ends[at + width - 1 : at + width - 1 + 65536] or ends[-1:]
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[at : at + 65536], last)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, code)``: the 64-bit fingerprint of each whole text; null texts count as empty."""

    def scan(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            codes = pa.array([fingerprint(t.as_py() or b"", width) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["doc_id", "code"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(scan, "doc_id long, code long")


def _arc(start: int, length: int, segments: int) -> int:
    """Bit mask of ``length`` consecutive segments of the ring, from segment ``start``."""
    edges = [64 * i // segments for i in range(segments + 1)]
    mask = sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in {(start + j) % segments for j in range(length)})
    return mask - (1 << 64) if mask >> 63 else mask


def _flips(code: str, most: int) -> F.Column:
    """All values within ``most`` flipped bits of ``code``, with the number flipped."""
    masks = [(k, sum(1 << b for b in bits)) for k in range(most + 1) for bits in combinations(range(64), k)]
    signed = [(k, m - (1 << 64) if m >> 63 else m) for k, m in masks]
    table = ",".join(f"named_struct('k',{k},'m',{m}L)" if m > -(1 << 63) else f"named_struct('k',{k},'m',shiftleft(1L,63))" for k, m in signed)
    return F.expr(f"transform(array({table}), f -> named_struct('k', f.k, 'z', {code} ^ f.m))")


def fingerprint_links(codes: DataFrame, max_distance: int = MAX_DISTANCE, segments: int = SEGMENTS) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``codes.code`` exactly as all
    pairs within ``max_distance`` bits would.

    The 64 bits form a ring of segments.  For every pair within the distance there is a
    segment from which each chain of ``n`` consecutive segments differs in at most
    ``n * max_distance / segments`` bits.  The longest chain whose budget is zero is the
    join key; the budgets of the longer chains prune candidates before the full check.

    Where more than ``PAIRWISE_UP_TO`` values share a key, pairs would grow with the
    square of that set.  Those values are linked through midpoints instead: two values are
    within the distance if and only if some midpoint lies within half of it from both.
    """
    if not 0 <= max_distance < min(4, segments):
        raise ValueError("max_distance must be between 0 and 3 and below the number of segments")
    own = codes.select("code").distinct()
    alike = max(n for n in range(1, segments + 1) if n * max_distance // segments == 0)
    keys = F.array(*(F.struct(F.lit(i).alias("i"), F.col("code").bitwiseAND(F.lit(_arc(i, alike, segments))).alias("part")) for i in range(segments)))
    keyed = own.select("code", F.explode(keys).alias("key")).select("code", "key.i", "key.part")
    sized = staged(keyed.join(keyed.groupBy("i", "part").agg(F.count("*").alias("n")).where("n > 1"), ["i", "part"]))
    few = sized.where(F.col("n") <= PAIRWISE_UP_TO)
    budgets = " and ".join(
        f"(i <> {i} or bit_count((a.code ^ b.code) & {_arc(i, n, segments)}L) <= {n * max_distance // segments})"
        for i in range(segments) for n in range(alike + 1, segments)
    ) or "true"
    pairs = few.alias("a").join(few.alias("b"), ["i", "part"]).where("a.code < b.code").where(budgets)
    pairs = pairs.where(f"bit_count(a.code ^ b.code) <= {max_distance}").select(F.col("a.code").alias("a"), F.col("b.code").alias("b"))
    near, far = max_distance // 2, (max_distance + 1) // 2
    many = sized.where(F.col("n") > PAIRWISE_UP_TO).select("code").distinct()
    around = many.select("code", F.explode(_flips("code", far)).alias("f")).select("code", "f.k", "f.z")
    hubs = around.groupBy("z").agg(F.min(F.when(F.col("k") <= near, F.col("code"))).alias("hub"), F.count("*").alias("n")).where("n > 1 and hub is not null")
    through = around.join(hubs, "z").where("code <> hub").select(F.col("code").alias("a"), F.col("hub").alias("b"))
    return pairs.unionByName(through).distinct()


def near_duplicate_groups(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, id_column: str = "doc_id") -> DataFrame:
    """``(doc_id, code, component_id)``: documents whose fingerprints are connected by steps
    of at most ``max_distance`` bits share the smallest ``doc_id`` among them.

    Every text takes part: null and empty ones have fingerprint zero.  Repeated rows stay.
    Rows without an id take their group's id but never name it.  An empty table gives an
    empty result.
    """
    coded = staged(with_fingerprints(docs, width, id_column))
    groups = connected_components(fingerprint_links(coded, max_distance))
    first = coded.groupBy("code").agg(F.min("doc_id").alias("first"))
    named = first.join(groups.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return coded.join(named.select("code", "component").join(smallest, "component"), "code").select("doc_id", "code", "component_id")


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hex digits."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: one of smallest id, or any if none has an id."""
    row = unused_name(docs, "row")
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()))  # ids may be missing or repeated
    groups = near_duplicate_groups(rows, id_column=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", row)
    first = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col(f"first.{row}").alias(row)), row, "left_semi").select(*(f"`{c}`" for c in docs.columns))
