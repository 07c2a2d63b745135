"""Graph jobs over register cross-references, as iterated DataFrame joins.

``site_components`` finds connected components by min-label propagation: every
round joins the edge list with the current labels and keeps the smallest label
per node (a hash aggregate, so a hub with many neighbours is combined map-side).
Rounds repeat until no label changes; labels are checkpointed to the cluster's
checkpoint folder each round so lineage stays short.

``operator_change_chains`` follows a functional graph (one chosen successor per
node) by pointer doubling: after k rounds each node knows the node 2^k steps
ahead, so chains of any length resolve in O(log n) joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..spec import GENERATING_UNIT_TABLES
from .warehouse import good, warehouse_for


def _split_numbers(col: str) -> F.Column:
    return F.filter(F.transform(F.split(F.col(col), ","), lambda x: F.trim(x)), lambda x: x != "")


def site_edges(wh) -> DataFrame:
    """Undirected edges (a, b) between register numbers that belong to one site."""
    lok = wh.table("Lokation")
    lists = lok.select(
        F.col("MastrNummer").alias("a"),
        F.explode(
            F.concat(
                F.coalesce(_split_numbers("VerknuepfteEinheitenMaStRNummern"), F.array().cast("array<string>")),
                F.coalesce(_split_numbers("NetzanschlusspunkteMaStRNummern"), F.array().cast("array<string>")),
            )
        ).alias("b"),
    )
    units = wh.units("EinheitMastrNummer", "LokationMaStRNummer", tables=GENERATING_UNIT_TABLES).select(
        F.col("EinheitMastrNummer").alias("a"), F.col("LokationMaStRNummer").alias("b")
    )
    naps = wh.table("Netzanschlusspunkt").select(
        F.col("NetzanschlusspunktMastrNummer").alias("a"), F.col("LokationMaStRNummer").alias("b")
    )
    e = lists.unionByName(units).unionByName(naps).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    return e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).where(F.col("a") != F.col("b")).distinct()


def site_nodes(wh, edges: DataFrame) -> DataFrame:
    stored = (
        wh.units("EinheitMastrNummer", tables=GENERATING_UNIT_TABLES).select(F.col("EinheitMastrNummer").alias("node"))
        .unionByName(wh.table("Lokation").select(F.col("MastrNummer").alias("node")))
        .unionByName(wh.table("Netzanschlusspunkt").select(F.col("NetzanschlusspunktMastrNummer").alias("node")))
    )
    return stored.unionByName(edges.select(F.col("a").alias("node"))).where(F.col("node").isNotNull()).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, site): site is the smallest node of the node's connected component.

    ``edges`` must hold both directions.  Converges after as many rounds as the
    longest shortest path in a component; no round limit is imposed."""
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        proposals = edges.join(labels, edges.a == labels.node).select(F.col("b").alias("node"), "label")
        new = (
            labels.unionByName(proposals)
            .groupBy("node")
            .agg(F.min("label").alias("label"))
            .checkpoint(eager=True)
        )
        changed = new.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select("node", F.col("label").alias("site"))


def site_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every register number with its site (smallest number in its component) and the
    site's size."""
    wh = warehouse_for(spark, data_dir)
    edges = site_edges(wh).checkpoint(eager=True)
    comps = connected_components(site_nodes(wh, edges), edges)
    sizes = comps.groupBy("site").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "site").select("node", "site", "size")


def _double(jumps: DataFrame) -> DataFrame:
    """One doubling round over (node, nxt, hops, mn)."""
    a = jumps.alias("a")
    b = jumps.alias("b")
    return a.join(b, F.col("a.nxt") == F.col("b.node")).select(
        F.col("a.node").alias("node"),
        F.col("b.nxt").alias("nxt"),
        (F.col("a.hops") + F.col("b.hops")).alias("hops"),
        F.least(F.col("a.mn"), F.col("b.mn")).alias("mn"),
    )


def _resolve(succ: DataFrame, nodes: DataFrame, rounds: int) -> DataFrame:
    """Jump table after ``rounds`` doublings: for each node the node reached after
    min(2^rounds, steps to a terminal) steps, the hops taken and the smallest node
    visited on the way (positions 1..hops)."""
    jumps = nodes.join(succ, "node", "left").select(
        "node",
        F.coalesce("succ", "node").alias("nxt"),
        F.when(F.col("succ").isNotNull(), 1).otherwise(0).alias("hops"),
        F.col("succ").alias("mn"),
    )
    jumps = jumps.checkpoint(eager=True)
    for _ in range(rounds):
        jumps = _double(jumps).checkpoint(eager=True)
    return jumps


def change_chains(edges: DataFrame) -> DataFrame:
    """(operator, final, hops) for every node with an outgoing edge; edges (old, new)."""
    succ = edges.groupBy(F.col("old").alias("node")).agg(F.min("new").alias("succ")).checkpoint(eager=True)
    nodes = succ.select("node").unionByName(succ.select(F.col("succ").alias("node"))).distinct()
    n = max(nodes.count(), 2)
    rounds = math.ceil(math.log2(n)) + 1
    jumps = _resolve(succ, nodes, rounds)
    terminal = nodes.join(succ, "node", "left_anti").select(F.col("node").alias("t"))
    reached = jumps.join(terminal, jumps.nxt == terminal.t, "left")
    ends = reached.where(F.col("t").isNotNull()).select("node", F.col("nxt").alias("final"), "hops")
    # Walks that never reach a terminal end on a cycle; its smallest node is the
    # minimum over 2^rounds >= n steps taken from any node on the cycle.
    cyc = reached.where(F.col("t").isNull()).select("node", F.col("nxt").alias("c"))
    cycle_min = jumps.select(F.col("node").alias("c"), F.col("mn").alias("final"))
    on_cycle = cyc.join(cycle_min, "c").select("node", "final")
    # Distances to that node: cut its outgoing edge and resolve again.
    cut_nodes = on_cycle.select(F.col("final").alias("node")).distinct()
    cut_succ = succ.join(cut_nodes, "node", "left_anti")
    dist = _resolve(cut_succ, nodes, rounds).select("node", F.col("hops").alias("d"))
    cyc_hops = on_cycle.join(dist, "node").select("node", "final", "d")
    # The cycle's smallest node itself walks the whole cycle back to itself.
    self_ = cyc_hops.where(F.col("node") == F.col("final")).join(succ, "node").alias("s").join(
        dist.alias("x"), F.col("s.succ") == F.col("x.node")
    ).select(F.col("s.node").alias("node"), F.col("s.final").alias("final"), (F.col("x.d") + 1).alias("hops"))
    others = cyc_hops.where(F.col("node") != F.col("final")).select("node", "final", F.col("d").alias("hops"))
    all_ = ends.unionByName(others).unionByName(self_)
    return all_.join(succ.select("node"), "node").select(
        F.col("node").alias("operator"), "final", F.col("hops").cast("int").alias("hops")
    )


def operator_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each grid operator that handed units over, with its final successor and hops."""
    wh = warehouse_for(spark, data_dir)
    rows = good(wh, "EinheitenAenderungNetzbetreiberzuordnung")
    edges = (
        rows.select(F.col("NetzbetreiberMastrNummerAlt").alias("old"), F.col("NetzbetreiberMastrNummerNeu").alias("new"))
        .where(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")))
        .distinct()
    )
    return change_chains(edges)
