"""Merkle manifest of a dataset by time-forward processing.

Every row is a leaf, every group of rows a tree, and the roots of all groups are the leaves
of one more tree.  A node is labelled by its level and its place in it.  On the way up, a
queue ordered by label hands each parent the digests of its children; on the way back, each
parent hands its children the rest of their proof.  One task holds the queue for a stretch
of leaves (``STRETCH``), and Spark's sorted shuffles carry the messages between stretches, so
neither a large group nor the table as a whole ever has to fit into one place.
"""

from __future__ import annotations

import hashlib
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .._shipping import ship_by_value
from .storage import read_table, staged

ship_by_value(__name__)

FANOUT = 8
LEVELS = 4
#: Leaves below one node that is ``LEVELS`` above them.
STRETCH = FANOUT**LEVELS
NODE = "tree string, at bigint, size bigint, digest string"
MESSAGE = "tree string, stretch bigint, subroot string, root string, before array<string>, after array<string>"


def digest_of(*values: str) -> Column:
    """SHA-256 of SQL expressions, each with its length in bytes so that no two rows read alike."""
    parts = (f"coalesce(concat(octet_length(cast({v} as string)), ':', cast({v} as string)), '-')" for v in values)
    return F.expr(f"sha2(concat({', '.join(parts)}), 256)")


def height(size: int) -> int:
    """Levels that one task climbs in a tree whose present level has ``size`` nodes."""
    return next((h for h in range(LEVELS) if FANOUT**h >= size), LEVELS)


def climb(digests: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The node ``levels`` above ``digests``, and the children of every node by its label."""
    queue = [(1, i // FANOUT, i, d) for i, d in enumerate(digests)] if levels else []
    heapify(queue)
    children: dict[tuple[int, int], list[str]] = {}
    digest = digests[0]
    while queue:
        label = queue[0][:2]
        run = children[label] = []
        while queue and queue[0][:2] == label:
            run.append(heappop(queue)[3])
        digest = hashlib.sha256("".join(run).encode()).hexdigest()
        level, at = label
        if level < levels:
            heappush(queue, (level + 1, at // FANOUT, at, digest))
    return digest, children


def proofs(digests: list[str], levels: int, before: list[str], after: list[str]) -> tuple[list[list[str]], list[list[str]]]:
    """Siblings before and after the path of each of ``digests``, level by level; the
    arguments hold those of the node ``levels`` above."""
    _, children = climb(digests, levels)
    rest = {(levels, 0): (before, after)}
    for (level, at), run in reversed(children.items()):  # parents come after their children in the queue
        above_before, above_after = rest.pop((level, at))
        for i in range(len(run)):
            rest[level - 1, at * FANOUT + i] = (["".join(run[:i]), *above_before], ["".join(run[i + 1 :]), *above_after])
    own = [rest[0, i] for i in range(len(digests))]
    return [b for b, _ in own], [a for _, a in own]


def numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their place ``at`` in the tree and the tree's ``size``, in the order of
    ``place`` and, where that is equal, of ``digest``.  Ranges of rows are numbered in
    parallel; only their sizes, one row for each range and tree, are added up."""
    order = ["tree", "place", "digest"]
    rows = staged(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()))
    rows = rows.withColumn("range", F.shiftright("number", 33))
    ranges = rows.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("tree", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(ranges, ["tree", "range"]).withColumn("at", F.col("number") + F.col("shift")).drop("range", "shift", "number", "place")


def _stretches(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("stretch", F.floor(F.col("at") / STRETCH).cast("long"))


def _in_order(nodes: pa.Table) -> tuple[pa.Table, list[str], int]:
    nodes = nodes.sort_by("at")
    return nodes, nodes.column("digest").to_pylist(), height(nodes.column("size")[0].as_py())


def _upwards(nodes: DataFrame) -> DataFrame:
    """One node for each stretch of ``nodes``."""

    def top(nodes: pa.Table) -> pa.Table:
        nodes, digests, levels = _in_order(nodes)
        tree, stretch, size = (nodes.column(c)[0].as_py() for c in ("tree", "stretch", "size"))
        return pa.table({"tree": [tree], "at": [stretch], "size": [-(-size // STRETCH)], "digest": [climb(digests, levels)[0]]})

    return staged(_stretches(nodes.select("tree", "at", "size", "digest")).groupBy("tree", "stretch").applyInArrow(top, NODE))


def _downwards(nodes: DataFrame, messages: DataFrame) -> DataFrame:
    """``nodes`` with what the node above their stretch was sent, and their own proofs."""

    def deliver(nodes: pa.Table, message: pa.Table) -> pa.Table:
        nodes, digests, levels = _in_order(nodes)
        sent = message.to_pylist()[0]
        before, after = proofs(digests, levels, sent["before"], sent["after"])
        texts = pa.list_(pa.string())
        nodes = nodes.drop_columns(["size", "stretch"])
        for name in ("subroot", "root"):
            nodes = nodes.append_column(name, pa.array([sent[name]] * len(digests), pa.string()))
        return nodes.append_column("before", pa.array(before, texts)).append_column("after", pa.array(after, texts))

    own = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema.fields if f.name != "size"]
    schema = ", ".join([*own, *MESSAGE.split(", ")[2:]])
    return _stretches(nodes).groupBy("tree", "stretch").cogroup(messages.groupBy("tree", "stretch")).applyInArrow(deliver, schema)


def _bands(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and what lies ``LEVELS``, twice ``LEVELS`` and so on above, up to one node for each tree."""
    bands = [nodes, _upwards(nodes)]
    while (bands[-1].agg(F.max("size")).first()[0] or 0) > 1:
        bands.append(_upwards(bands[-1]))
    return bands


def _delivered(bands: list[DataFrame], messages: DataFrame) -> DataFrame:
    for nodes in reversed(bands[1:-1]):
        messages = _downwards(nodes, messages).withColumnRenamed("at", "stretch").drop("digest")
    return _downwards(bands[0], messages)


def with_proofs(rows: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and their proof: in ``before`` and ``after``, for each
    level, the joined digests of the siblings on either side.

    The arguments name columns.  Each value of ``group``, null included, is a tree; its leaves
    are in ascending order of ``order``, null first, and repeated ones in that of ``digest``.
    A parent's digest is that of its up to ``FANOUT`` children's, joined as text.  An empty
    table gives an empty result.  Columns of ``rows`` named like a result are replaced.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "before", "after")]
    named = F.when(F.col(group).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))  # null sorts first
    leaves = rows.select(named.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in own)).alias("row"))
    low = _bands(numbered(leaves))
    subroots = low[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest", F.col("tree").alias("group"))
    high = _bands(numbered(subroots))
    none = F.array().cast("array<string>")
    start = high[-1].select("tree", F.lit(0).cast("long").alias("stretch"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), none.alias("before"), none.alias("after"))
    sent = staged(_delivered(high, start)).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("stretch"), F.col("digest").alias("subroot"), "root", "before", "after")
    return _delivered(low, sent).select("row.*", "subroot", "root", "before", "after")


def folded(digest: str) -> Column:
    """The root that follows from the column ``digest`` and the row's proof."""
    return F.expr(f"aggregate(arrays_zip(before, after), {digest}, (d, s) -> sha2(concat(s.before, d, s.after), 256))")


ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, one tree for each language.  To show that a
    change is found, the text of every third document is put into lower case before it is
    checked against its proof."""
    docs = read_table(spark, sf_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    shown = digest_of(*fields, f"translate(text, '{ASCII_UPPER}', '{ASCII_UPPER.lower()}')")
    leaves = docs.select("doc_id", "lang", digest_of(*fields, "text").alias("leaf"), F.when(changed, shown).alias("shown"))
    proven = with_proofs(leaves, "lang", "doc_id", "leaf").withColumn("shown", F.coalesce("shown", "leaf"))
    siblings = F.sha2(F.expr("array_join(zip_with(before, after, (b, a) -> concat(b, a)), '')"), 256)
    rooted = proven.select("doc_id", "leaf", "subroot", "root", siblings.alias("proof_sha256"), folded("shown").alias("folded_root"))
    return rooted.withColumn("verified", F.col("folded_root") == F.col("root"))
