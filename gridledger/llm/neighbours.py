"""Approximate nearest neighbours by multi-index hashing of learned binary codes.

Vectors become binary codes: each of several learned rotations gives one bit per component, the
side of the mean on which it lies.  Codes are split into substrings.  Two codes within a Hamming
radius agree within ``radius / substrings`` bits in at least one substring, so probing all values that
near in each substring's index finds every code within the radius.  These are compared in full,
and those within the radius are ranked by the distance of their original vectors.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .._shipping import ship_by_value
from .storage import read_table

ship_by_value(__name__)

NEAREST = 10
#: The rotations and the radius are learned from at most this many vectors.
SAMPLE = 8000
ROTATIONS = 4
#: The radius takes in this share of the sample's true neighbours.
COVERED = 0.985
#: Vectors that are searched at once, and queries that search them.
BLOCK, QUERY_BLOCK = 8192, 1024
FOUND = "query_id long, vec_id long, score double"


class Codes:
    def __init__(self, sample: np.ndarray, rounds: int = 20):
        rng = np.random.default_rng(7)
        size = sample.shape[1]
        self.mean = sample.mean(0)
        centred = sample - self.mean
        self.rotations = []
        for _ in range(ROTATIONS):
            rotation = np.linalg.qr(rng.standard_normal((size, size)))[0]
            for _ in range(rounds):  # turn the axes towards the corners that the vectors are nearest to
                left, _, right = np.linalg.svd(np.where(centred @ rotation > 0, 1.0, -1.0).T @ centred)
                rotation = (left @ right).T
            self.rotations.append(rotation)
        codes = self.of(sample)
        self.radius = self._radius(sample, codes)

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = np.hstack([(vectors - self.mean) @ r > 0 for r in self.rotations])
        bits = np.pad(bits, ((0, 0), (0, -bits.shape[1] % 16)))
        return np.packbits(bits, axis=1).view(np.uint16)

    def _radius(self, sample: np.ndarray, codes: np.ndarray) -> int:
        apart = []
        for i in range(0, len(sample), max(1, len(sample) // 500)):
            gaps = ((sample - sample[i]) ** 2).sum(1)
            gaps[i] = np.inf
            near = np.argsort(gaps)[: min(NEAREST, len(sample) - 1)]
            apart += np.bitwise_count(codes[near] ^ codes[i]).sum(1).tolist()
        return int(np.quantile(apart, COVERED)) if apart else 0


def _search(codes: Codes, ids, vectors, query_ids, queries):
    """The nearest vectors of the block for each query: ``(query_id, vec_id, score)``."""
    own, probes = codes.of(vectors), codes.of(queries)
    substrings = own.shape[1]
    values = np.arange(1 << 16, dtype=np.uint16)
    # The index: for each substring, the rows in the order of their values.
    order = [np.argsort(own[:, s], kind="stable") for s in range(substrings)]
    sizes = [np.bincount(own[:, s], minlength=1 << 16) for s in range(substrings)]
    starts = [np.cumsum(n) - n for n in sizes]
    held = [n > 0 for n in sizes]
    # If every substring differed in more bits than it is probed for, the codes would be beyond the radius.
    reach, rest = divmod(codes.radius, substrings)
    near = [values[np.bitwise_count(values) <= reach - (s > rest)] for s in range(substrings)]
    for query_id, query, code in zip(query_ids, queries, probes):
        found = np.zeros(len(own), bool)
        for s in range(substrings):
            at = near[s] ^ code[s]
            at = at[held[s][at]]
            count = sizes[s][at]
            found[order[s][np.repeat(starts[s][at] - np.cumsum(count) + count, count) + np.arange(count.sum())]] = True
        found &= ids != query_id
        rows = np.flatnonzero(found)
        rows = rows[np.bitwise_count(own[rows] ^ code).sum(1, dtype=np.int32) <= codes.radius]
        if len(rows) < NEAREST:  # too few within the radius: widen it for this query
            apart = np.bitwise_count(own ^ code).sum(1, dtype=np.int32)
            others = np.flatnonzero(ids != query_id)
            rows = others[apart[others] <= np.partition(apart[others], min(NEAREST, len(others)) - 1)[min(NEAREST, len(others)) - 1]] if len(others) else others
        score = np.sqrt(((vectors[rows] - query) ** 2).sum(1))
        for k in np.lexsort((ids[rows], score))[:NEAREST]:
            yield query_id, int(ids[rows[k]]), float(score[k])


def _unpacked(batch: dict) -> tuple[np.ndarray, np.ndarray]:
    vectors = np.frombuffer(b"".join(batch["vectors"]), np.float64)
    ids = np.frombuffer(b"".join(batch["ids"]), np.int64)
    return ids, vectors.reshape(len(ids), -1)


def _once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeated rows would take up the places of other neighbours."""
    rows = np.column_stack([ids.view(np.float64), vectors])
    first = np.unique(rows.view(f"V{rows.shape[1] * 8}").ravel(), return_index=True)[1]
    return ids[first], vectors[first]


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors: ``(ids, vectors)`` as packed numbers."""

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                ids = part.column(0).to_numpy().astype(np.int64)
                numbers = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([numbers.tobytes()])], ["ids", "vectors"])

    return vectors.mapInArrow(scan, "ids binary, vectors binary")


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a finite vector that is not zero, of the length that most of them have."""
    numbers = F.col("embedding").cast("array<double>")
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), numbers.alias("embedding")).where("vec_id is not null and size(embedding) > 0")
    kept = kept.where("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    usual = kept.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("embedding") == (usual["n"] if usual else 0))


def nearest(vectors: DataFrame, queries: F.Column) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest rows of ``vectors(vec_id, embedding)`` for
    each row that fulfils ``queries``, by Euclidean distance, ties to the smaller id.

    Null, zero and non-finite vectors take no part; a query never finds its own id, and
    repeated rows count once.  Where fewer candidates exist, all are returned.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors)
    total = usable.count()
    # Tasks send only rows of small hashes, about twice the sample in all, however many tasks there are.
    hashed, largest = F.xxhash64("vec_id"), min((1 << 63) - 1, (1 << 65) * SAMPLE // max(1, total) - (1 << 63))
    drawn = usable.where(hashed <= largest).orderBy(hashed, "vec_id").limit(SAMPLE).collect()
    if len(drawn) < 2:  # very few different ids
        drawn = usable.limit(SAMPLE).collect()
    schema = "query_id long, rank int, vec_id long, score double"
    if len(drawn) < 2:
        return spark.createDataFrame([], schema)
    codes = Codes(np.array([r["embedding"] for r in drawn], np.float64))
    wanted = usable.where(queries)
    # Each task compares one full block of vectors with one of queries, however the input was split.
    blocks, query_blocks = (max(1, ceil(rows / n)) for rows, n in ((total, BLOCK), (wanted.count(), QUERY_BLOCK)))
    asked = _packed(wanted.repartition(query_blocks), QUERY_BLOCK).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))

    def search(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, own = _once(*_unpacked({"ids": [row["ids"]], "vectors": [row["vectors"]]}))
                query_ids, wanted = _unpacked({"ids": [row["query_ids"]], "vectors": [row["queries"]]})
                rows = list(_search(codes, ids, own, query_ids.tolist(), wanted))
                columns = list(zip(*rows)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    # Every block of queries meets every block of vectors: the blocks are few and packed.
    found = _packed(usable.repartition(blocks), BLOCK).crossJoin(asked).mapInArrow(search, FOUND)
    first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
