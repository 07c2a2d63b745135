"""How far the word use of each source differs from the others in its language.

Counts are kept as bitmaps: for each source and each count, a set of the terms that occur
exactly that often.  Two sets that are ANDed hold the terms of one cell of the joint
distribution of two sources, and all terms of a cell differ by the same amount, so the
popcount times that amount is their part of the distance.  The set of the terms that a source
lacks is the complement of its other sets.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .._shipping import ship_by_value
from .storage import read_table, staged

ship_by_value(__name__)

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Added to each count, in a distribution that adds up to ``SCALE``.
SMOOTHING, SCALE = 5, 1_000_000_000
#: Letters stay, in lower case, and so do all bytes of non-ASCII characters; the rest parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
#: Distinct terms that a task holds before it passes their counts on.
HELD_TERMS = 1 << 19
#: Terms that are numbered together; each such part of a language is sorted by one task.
NUMBERED_TERMS = 1 << 12
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: partial counts of terms and of the documents that hold them."""

    def flush(counts, held):
        rows = [(*g, t.decode("utf-8", "replace"), n, held[g][t]) for g, found in counts.items() for t, n in found.items()]
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*GROUP, "term", "n", "docs"])

    def scan(batches):
        counts, held = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms = text.as_py().translate(TERM_BYTES).split()
                group = lang.as_py(), source.as_py()
                counts[group].update(terms)
                held[group].update(set(terms))
                if len(counts[group]) > HELD_TERMS or len(counts) > HELD_TERMS:
                    yield flush(counts, held)
                    counts.clear(), held.clear()
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield flush(counts, held)
                counts.clear(), held.clear()
        yield flush(counts, held)

    return docs.select(*GROUP, F.col("text").cast("binary")).mapInArrow(scan, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a count in a distribution, as an exact whole number."""
    return F.expr(f"1 + (cast({n} + {SMOOTHING} as decimal(20,0)) * {SCALE}BD) div cast({total} + {SMOOTHING} * {terms} as decimal(38,0))")


def count_bitmaps(counts: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, part, word, source, p, bits)``: the terms of each source and count, 64 to a word,
    with their share ``p``; the terms that a source lacks have the share of a count of zero."""
    place = ["lang", "part", "word"]
    cells = counts.join(terms.select("lang", "term", *place[1:], "bit"), ["lang", "term"])
    levels = cells.groupBy(*place, "source", "n").agg(F.bit_or("bit").alias("bits"))
    used = levels.groupBy(*place, "source").agg(F.bit_or("bits").alias("used"))
    whole = terms.groupBy(*place).agg(F.bit_or("bit").alias("whole")).join(groups.select(*GROUP), "lang")
    lacking = F.col("whole").bitwiseAND(F.bitwise_not(F.coalesce("used", F.lit(0).cast("long"))))
    zeros = whole.join(used, [*place, "source"], "left").select(*place, "source", F.lit(0).cast("long").alias("n"), lacking.alias("bits")).where("bits <> 0")
    return levels.unionByName(zeros).join(groups, GROUP).select(*place, "source", share("n", "total", "terms").alias("p"), "bits")


def source_distances(bitmaps: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the distance of each source to each other one of its language."""
    a, b = bitmaps.alias("a"), bitmaps.select("lang", "part", "word", F.col("source").alias("item"), F.col("p").alias("q"), F.col("bits").alias("others")).alias("b")
    cell = F.expr("bit_count(bits & others) * abs(p - q)")
    half = a.join(b, ["lang", "part", "word"]).where("source < item").groupBy("lang", "source", "item").agg(F.sum(cell).alias("value"))
    pairs = groups.select(*GROUP).join(groups.select("lang", F.col("source").alias("item")), "lang").where("source < item")
    known = pairs.join(half, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)).cast("long"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return known.select("lang", F.explode(both).alias("pair"), "value").select("lang", "pair.*", "value")


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` ranks all other sources of the language by distance; part ``term`` the up to
    ``top`` terms that the source uses more than its language does.  Terms are runs of letters
    in at least ``min_documents`` documents of the language.  Null languages, sources and texts
    count as empty ones, repeated rows count again, and an empty table gives an empty result.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")))
    found = term_counts(texts).withColumn("held", F.sum("docs").over(Window.partitionBy("lang", "term")))
    counts = staged(found.where(F.col("held") >= min_documents).groupBy(*GROUP, "term").agg(F.sum("n").alias("n")))
    common = staged(counts.groupBy("lang", "term").agg(F.sum("n").alias("all")))
    parts = 1 + common.count() // NUMBERED_TERMS
    # Terms of similar frequency share a word, so that few counts occur in each.
    number = F.row_number().over(Window.partitionBy("lang", "part").orderBy(F.desc("all"), "term")) - 1
    terms = common.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts))).withColumn("number", number)
    terms = staged(terms.select("lang", "term", "all", "part", F.expr("number div 64").alias("word"), F.expr("shiftleft(1L, number % 64)").alias("bit")))

    languages = terms.groupBy("lang").agg(F.sum("all").alias("lang_total"), F.count("*").alias("terms"))
    totals = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = texts.select(*GROUP).distinct().join(totals, GROUP, "left").join(languages, "lang", "left")
    groups = staged(groups.select(*GROUP, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total", "lang_total", "terms"))))

    pairs = source_distances(staged(count_bitmaps(counts, terms, groups)), groups)
    above = counts.join(common, ["lang", "term"]).join(groups, GROUP).select(*GROUP, F.col("term").alias("item"), (share("n", "total", "terms") - share("`all`", "lang_total", "terms")).alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    ranked = [part.select(*GROUP, F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank")) for name, part in (("pair", pairs), ("term", above.where("value > 0")))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top))


def document_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distances between the sources of ``documents``, and the terms typical of each."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
