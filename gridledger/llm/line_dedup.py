"""Find lines that repeat across documents, allowing for a few edits, by a segment-partition join.

A line is cut into one segment more than edits are allowed, so a line within that many edits
holds at least one of the segments unchanged.  Segments are indexed under the line's length.
Each line probes the index of its own and of slightly smaller lengths with those of its
substrings that can match there, and the lines found are verified by banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .components import connected_components
from .storage import read_table, staged, unused_name

MAX_EDITS = 2
#: Two edits make another word of a short line, so text is only removed for an edited repeat that has
#: at least this many characters for each edit.  Equal lines repeat at any length.
CHARS_PER_EDIT = 20
#: Lines within a few edits hold nearly as many of each of these letters, and of all others, which
#: spares most comparisons.  Counts are kept modulo 32.
COUNTED = "aeinorsthdl"


def document_lines(docs: DataFrame, ids: list[str] = ["doc_id"]) -> DataFrame:
    """``(*ids, line_no, line, line_key)`` for all lines but blank ones, without spaces at either end."""
    lines = docs.select(*ids, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.withColumn("line", F.trim("line")).where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))


def _letters(line: Column) -> Column:
    counts = []
    for letter in COUNTED:  # each letter leaves a shorter line to the next one
        rest = F.replace(line, F.lit(letter), F.lit(""))
        counts.append(F.octet_length(line) - F.octet_length(rest))
        line = rest
    return sum((F.shiftleft(F.pmod(n, F.lit(32)).cast("long"), 5 * i) for i, n in enumerate([*counts, F.length(line)])), F.lit(0).cast("long"))


def _signature(segment: int, length: Column, start: Column, size: Column) -> Column:
    return F.xxhash64(F.lit(segment), length, F.col("line").substr((start + 1).cast("int"), size.cast("int")))


def _signatures(edits: int, probing: bool) -> Column:
    """Segments of the line itself, or all substrings to probe the index of shorter lines with."""
    found, parts = [], edits + 1
    for less in range(edits + 1 if probing else 1):
        length = F.col("n") - less
        for i in range(parts):
            start, end = F.floor(length * i / parts), F.floor(length * (i + 1) / parts)
            # A segment moves no further than the edits before it allow, nor those after it.
            moves = range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1) if probing else [0]
            found += [F.struct(F.lit(less).alias("less"), _signature(i, length, start + move, end - start).alias("signature")) for move in moves]
    return F.array(*found)


def line_links(lines: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = 0) -> DataFrame:
    """``(a, b, edits)``: keys of different lines of ``lines(line_key, line)`` within ``max_edits`` edits,
    and with at least ``chars_per_edit`` characters for each edit.

    Lines of up to ``max_edits`` characters, any two of which are that close, link to none.
    """
    lines = lines.where(F.length("line") >= max(max_edits + 1, chars_per_edit)).withColumn("letters", _letters(F.lower("line")))
    distinct = lines.groupBy("line_key").agg(F.first("line").alias("line"), F.first("letters").alias("letters"))
    distinct = distinct.withColumn("n", F.length("line"))
    index = distinct.select("line_key", "letters", F.explode(_signatures(max_edits, False)).alias("s")).select("s.signature", F.col("line_key").alias("a"), F.col("letters").alias("of_a"))
    probes = distinct.select("line_key", "letters", F.explode(_signatures(max_edits, True)).alias("s")).select("s.signature", "s.less", F.col("line_key").alias("b"), F.col("letters").alias("of_b"))
    gaps = [f"((shiftright(of_a, {5 * i}) - shiftright(of_b, {5 * i})) & 31)" for i in range(len(COUNTED) + 1)]
    apart = " + ".join(f"least({gap}, 32 - {gap})" for gap in gaps)
    # A replaced letter changes two counts by one; an added or missing letter changes one.
    near = index.join(probes, "signature").where(f"a <> b and (less > 0 or a < b) and {apart} <= {2 * max_edits} - less")
    pairs = staged(near.select("a", "b").distinct())
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line_key")).distinct()
    texts = lines.select("line_key", "line").join(wanted, "line_key", "left_semi").groupBy("line_key").agg(F.first("line").alias("line"))
    left, right = (texts.select(F.col("line_key").alias(k), F.col("line").alias(f"line_{k}")) for k in "ab")
    verified = pairs.join(left, "a").join(right, "b").withColumn("edits", F.levenshtein("line_a", "line_b", max_edits))
    return verified.where(f"edits >= 0 and edits * {chars_per_edit} <= least(length(line_a), length(line_b))").select("a", "b", "edits")


def _placed(docs: DataFrame, ids: list[str], max_edits: int, chars_per_edit: int) -> DataFrame:
    """``(*ids, line_no, first, n_links)`` for every line; ``first`` has the ids and line number of the
    first place of its class."""
    lines = document_lines(docs, ids)
    links = staged(line_links(lines, max_edits, chars_per_edit))
    groups = connected_components(links.select("a", "b"))
    degree = links.select(F.explode(F.array("a", "b")).alias("line_key")).groupBy("line_key").agg(F.count("*").alias("n_links"))
    linked = groups.withColumnRenamed("node", "line_key").join(degree, "line_key")
    places = lines.select(*ids, "line_no", "line_key")
    first = places.groupBy("line_key").agg(F.min(F.struct(*ids, "line_no")).alias("first")).join(linked, "line_key", "left")
    named = first.select("line_key", "first", F.coalesce("component", "line_key").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    earliest = named.where("n_links > 0").groupBy("component").agg(F.min("first").alias("earliest"))
    classes = named.join(earliest, "component", "left").select("line_key", "n_links", F.coalesce("earliest", "first").alias("first"))
    return places.join(classes, "line_key").select(*ids, "line_no", "first", "n_links")


def line_classes(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = 0) -> DataFrame:
    """``(doc_id, line_no, class_doc, class_line, n_links)`` for every line that isn't blank.

    Equal lines, and lines connected by the steps of ``line_links``, form a class, named by the document
    and line number where it occurs first.  ``n_links`` counts the different lines within the distance.
    Null and empty texts have no lines; a line repeated inside a document belongs to one class as well.
    """
    places = _placed(docs, ["doc_id"], max_edits, chars_per_edit)
    return places.select("doc_id", "line_no", F.col("first.doc_id").alias("class_doc"), F.col("first.line_no").alias("class_line"), "n_links")


def repeated_document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of every line of the documents."""
    return line_classes(read_table(spark, sf_dir, "documents"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` where each class of lines stays only at its first place.

    ``n_chars``, if there is such a column, follows the new text.  Equal texts keep the same lines, so
    whole copies stay copies and are left to the search for near duplicates.  Only documents of which
    no line stays are left out: all their text stands in others.  Blank documents stay.
    """
    copies = docs.select("doc_id", "text", F.xxhash64("text").alias("copy"))
    stays = (F.col("first.copy") == F.col("copy")) & (F.col("first.line_no") == F.col("line_no"))
    places = _placed(copies, ["doc_id", "copy"], MAX_EDITS, CHARS_PER_EDIT).select("copy", "line_no", stays.alias("stays"))
    marked = places.groupBy("copy").agg(F.collect_set(F.when(~F.col("stays"), F.col("line_no"))).alias("dropped"), F.max("stays").alias("some"))
    copy, lines = unused_name(docs, "copy"), unused_name(docs, "lines")
    marked = marked.where(F.size("dropped") > 0).select(F.col("copy").alias(copy), F.struct("dropped", "some").alias(lines))
    joined = docs.withColumn(copy, F.xxhash64("text")).join(marked, copy, "left").where(f"{lines} is null or {lines}.some")
    numbers = F.map_from_arrays(f"{lines}.dropped", f"{lines}.dropped")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.map_contains_key(numbers, i)), "\n")
    text = F.when(F.col(lines).isNull(), F.col("text")).otherwise(kept)
    columns = [F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars") if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    return joined.withColumn("text", text).select(*columns)
