"""Toxicity by compression distance: text is toxic where a dictionary of toxic words shortens it
more than a dictionary of ordinary words does.

Both zstandard dictionaries start with the same common words, so ordinary text compresses alike
under either.  They end with the words that tell one class from the other.  Each window is one word
followed by a fixed ending that both dictionaries hold; the difference of its two compressed lengths
says how toxic it is.  Windows above the thresholds are counted in each document, and the counts
are calibrated to a probability on the labelled rows.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from .._shipping import ship_by_value
from .storage import read_table

ship_by_value(__name__)

#: The classifier is fitted on at most this many labelled rows of each class.
SAMPLE_PER_CLASS = 4000
#: Words that both dictionaries share, and the most that only one of them holds.
COMMON_WORDS, TELLING_WORDS = 3000, 800
#: Least log-likelihood ratio of a telling word.
EVIDENCE = 20.0
#: Bytes saved from which a window counts, each with its own weight.
THRESHOLDS = (3, 4, 6)
#: Windows whose lengths a task remembers.
KEPT_WINDOWS = 1_000_000


def training_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(word, ordinary, toxic)``: the different words before which each word stands, by class.
    Copies of a text add nothing to these counts."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ")
    pairs = docs.join(labels, "doc_id").select("toxic", F.explode(F.arrays_zip(F.concat(F.array(F.lit("")), words).alias("before"), words.alias("word"))).alias("p"))
    pairs = pairs.select("toxic", "p.before", "p.word").where("word <> ''").distinct()
    return pairs.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))


class CompressionDistance:
    def __init__(self, common: list[bytes], ordinary: list[bytes], toxic: list[bytes]):
        # The most telling words come last, where they are cheapest to refer to.
        shared = b" " + b" ".join(reversed(common)) + b" "
        self.contents = [shared + b"  ".join(reversed(words)) + b" " for words in (ordinary, toxic)]
        self.ending = b" " + b" ".join(reversed(common[:8]))
        self.start()

    def start(self) -> None:
        settings = zstandard.ZstdCompressionParameters(
            compression_level=3, strategy=zstandard.STRATEGY_LAZY2, min_match=3, window_log=17, hash_log=15, chain_log=16, search_log=4, target_length=16,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.compressors = []
        for content in self.contents:
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings))
        self.seen: set[bytes] = set()
        self.above: list[set[bytes]] = [set() for _ in THRESHOLDS]

    def __getstate__(self):
        return {"contents": self.contents, "ending": self.ending}

    def __setstate__(self, state):
        self.__dict__ |= state
        self.start()

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Per text and threshold: the logarithm of one plus the windows above it; and their share."""
        split = [t.lower().split() for t in texts]
        if len(self.seen) > KEPT_WINDOWS:
            self.seen.clear()
        new = {w for words in split for w in words}.difference(self.seen)
        ordinary, toxic = (c.compress for c in self.compressors)
        for word in new:
            window = b" " + word + self.ending
            saved = len(ordinary(window)) - len(toxic(window))
            for least, words in zip(THRESHOLDS, self.above):
                if saved >= least:
                    words.add(word)
        self.seen |= new
        counts = np.array([[sum(map(words.__contains__, own)) for words in self.above] for own in split], float).reshape(len(texts), len(THRESHOLDS))
        sizes = np.array([[max(1, len(own))] for own in split], float).reshape(len(texts), 1)
        return np.hstack([np.log1p(counts), np.sqrt(counts[:, :1] / sizes)])


def _calibrate(features: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression by Newton's method, with a mild pull towards zero."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights, pull = np.zeros(x.shape[1]), np.diag([0.05] * features.shape[1] + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (p - toxic) + pull @ weights)
    return weights


def _telling(rows, own: str, other: str, totals: dict[str, int]) -> list[bytes]:
    def evidence(row) -> float:
        return row[own] * math.log((row[own] + 0.5) / (totals[own] + 1) * (totals[other] + 1) / (row[other] + 0.5))

    found = sorted(((evidence(r), r["word"]) for r in rows if r[own] * totals[other] > 10 * r[other] * totals[own]), reverse=True)
    return [w.encode() for e, w in found if e >= EVIDENCE][:TELLING_WORDS]


def fit(docs: DataFrame, labels: DataFrame):
    """Fit ``(distance, weights)`` on ``labels(doc_id, toxic)``, of which each class gives at most
    ``SAMPLE_PER_CLASS`` rows, drawn by a hash of their id.  Rows with a null are left out."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    drawn = [known.where(F.col("toxic") == c).orderBy(*by_hash).limit(SAMPLE_PER_CLASS) for c in (0, 1)]
    sample = F.broadcast(drawn[0].unionByName(drawn[1]))
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words = training_words(texts, sample).cache()
    sums = words.agg(F.sum("ordinary"), F.sum("toxic")).first()
    totals = {"ordinary": sums[0] or 0, "toxic": sums[1] or 0}
    toxic = _telling(words.orderBy(F.desc(F.col("toxic") * F.log((F.col("toxic") + 0.5) / (F.col("ordinary") + 0.5) * (1 + totals["ordinary"]) / (1 + totals["toxic"]))), "word").limit(2 * TELLING_WORDS).collect(), "toxic", "ordinary", totals)
    common = [r["word"].encode() for r in words.where("ordinary > 0").orderBy(F.desc("ordinary"), "word").limit(COMMON_WORDS + 2 * TELLING_WORDS).collect()]
    common = [w for w in common if w not in set(toxic)]
    words.unpersist()
    distance = CompressionDistance(common[:COMMON_WORDS], common[COMMON_WORDS:][: max(1, len(toxic))], toxic)
    rows = _measured(texts.join(sample, "doc_id").select(F.col("toxic").cast("long"), "text"), "toxic", distance, None).collect()
    labelled = np.array([[r["toxic"], *r["features"]] for r in rows], float).reshape(len(rows), -1)
    return distance, _calibrate(labelled[:, 1:], labelled[:, 0])


def _probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def _measured(docs: DataFrame, kept: str, distance: CompressionDistance, weights) -> DataFrame:
    """``kept`` and the features of each text, or its score where weights are given."""

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                found = distance.features([t.as_py() or b"" for t in part.column(1).cast(pa.binary())])
                if weights is None:
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.tolist(), pa.list_(pa.float64()))], [kept, "features"])
                else:
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(_probability(found, weights))], [kept, "score"])

    return docs.mapInArrow(scan, f"{kept} long, " + ("features array<double>" if weights is None else "score double"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)``: the probability, from 0 to 1, that each whole text is toxic, learned from
    ``labels``.  Null texts count as empty; these get the score of a text without toxic words.
    Without any usable label every score is 0.5."""
    distance, weights = fit(docs, labels)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _measured(texts, "doc_id", distance, weights)


def _held_out() -> F.Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; one label in five is held out from training."""
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    scores = toxicity_scores(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those whose score is 0.5 or more.  Each row goes by its own text, whatever its id."""
    distance, weights = fit(docs, labels)

    def scan(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                found = distance.features([t.as_py() or b"" for t in part.column("text").cast(pa.binary())])
                yield part.filter(pa.array(_probability(found, weights) < 0.5))

    return docs.mapInArrow(scan, docs.schema)
