"""Archive members: the manifest, routing of members to tables, and coverage checks.

The member table has one row per file of an export archive (``archive,
export_date, member_ord, member, size, content``).  Everything here works on the
small metadata columns only; ``content`` is read by the XML scan alone, so
column pruning keeps the member bytes out of these plans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..spec import Registry

META_COLUMNS = ("archive", "export_date", "member_ord", "member", "size")


def read_members(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def as_members(members: DataFrame) -> DataFrame:
    """``members`` with the columns that members of ZIP archives have beside the usual ones:
    the archive's place among those of the same date, and how the content is packed."""
    absent = {"archive_ord": "bigint", "method": "int", "crc": "bigint"}
    return members.withColumns(
        {c: F.lit(0 if c == "archive_ord" else None).cast(t) for c, t in absent.items() if c not in members.columns}
    )


def archive_order(members: DataFrame) -> DataFrame:
    """One row per archive with ``archive_ord``: 1 for the earliest export date.

    The window runs over the distinct archives only (a handful of rows), never
    over members or their bytes."""
    archives = members.select("archive", "export_date").distinct()
    w = Window.orderBy("export_date", "archive")
    return archives.withColumn("archive_ord", F.dense_rank().over(w).cast("int"))


def archive_manifest(members: DataFrame) -> DataFrame:
    """archive, archive_ord, member, member_ord (1-based rank in its archive), size."""
    meta = members.select(*META_COLUMNS)
    w = Window.partitionBy("archive").orderBy("member_ord")
    return (
        meta.join(archive_order(meta), ["archive", "export_date"])
        .select(
            "archive",
            "archive_ord",
            "member",
            F.rank().over(w).cast("bigint").alias("member_ord"),
            "size",
        )
    )


def route_column(registry: Registry, member: Column | None = None) -> Column:
    """Struct(table, table_ord) of the first spec, in registry order, whose root is a
    case-sensitive prefix of the member name; NULL when none matches.

    The registry is configuration, so routing is a single CASE expression
    evaluated inside the scan stage: no join and no shuffle."""
    member = F.col("member") if member is None else member
    expr = None
    for t in sorted(registry, key=lambda t: t.order):
        hit = F.struct(F.lit(t.element).alias("table"), F.lit(t.order).cast("int").alias("table_ord"))
        cond = member.startswith(t.root)
        expr = F.when(cond, hit) if expr is None else expr.when(cond, hit)
    null = F.lit(None).cast("struct<table:string,table_ord:int>")
    return null if expr is None else expr.otherwise(null)


def route_members(members: DataFrame, registry: Registry, keep_content: bool = False) -> DataFrame:
    """Adds ``table`` and ``table_ord`` to each member (NULL when no spec matches)."""
    cols = list(META_COLUMNS) + (["archive_ord", "method", "crc", "content"] if keep_content else [])
    return (
        (as_members(members) if keep_content else members).select(*cols)
        .withColumn("_route", route_column(registry))
        .select(*cols, F.col("_route.table").alias("table"), F.col("_route.table_ord").alias("table_ord"))
    )


def is_xml(member: Column | None = None) -> Column:
    member = F.col("member") if member is None else member
    return member.endswith(".xml")


def reject_non_xml(members: DataFrame) -> DataFrame:
    """Members whose name does not end in exactly '.xml'."""
    return members.where(~is_xml()).select("archive", "member", "size")


def loadable_members(members: DataFrame, registry: Registry, keep_content: bool = True) -> DataFrame:
    """'.xml' members that route to a table: the input of the XML scan."""
    return route_members(members, registry, keep_content).where(is_xml() & F.col("table").isNotNull())


def archive_coverage(members: DataFrame, registry: Registry) -> DataFrame:
    """Per archive: members routed to no table ('no_spec') and registry tables with no
    '.xml' member ('no_member').  Either finding aborts a strict load."""
    spark = members.sparkSession
    routed = route_members(members, registry)
    no_spec = routed.where(F.col("table").isNull()).select(
        "archive", F.lit("no_spec").alias("kind"), "member", F.lit(None).cast("string").alias("table")
    )
    expected = members.select("archive").distinct().select(
        "archive", F.explode(F.array(*[F.lit(t.element) for t in registry])).alias("table")
    )
    present = routed.where(is_xml() & F.col("table").isNotNull()).select("archive", "table").distinct()
    no_member = (
        expected.join(present, ["archive", "table"], "left_anti")
        .select("archive", F.lit("no_member").alias("kind"), F.lit(None).cast("string").alias("member"), "table")
    )
    return no_spec.unionByName(no_member)


def load_order(members: DataFrame, registry: Registry) -> DataFrame:
    """1-based load position of each routed '.xml' member: export date, then the
    table's registry position, then directory position (never the name).

    Positions are computed without a global sort: members are numbered within
    their (export, table) group, and each group's offset comes from a running
    count over the small table of groups."""
    routed = loadable_members(members, registry, keep_content=False)
    group = ["export_date", "archive", "table_ord"]
    sizes = routed.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        *group,
        (
            F.sum("_n").over(Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    w = Window.partitionBy(*group).orderBy("member_ord")
    return routed.join(offsets, group).select(
        "archive",
        "member",
        "table",
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("load_pos"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=False), frames)


def archives_by_date(members: DataFrame) -> list[str]:
    """Archive names in export-date order (one row per archive reaches the driver)."""
    rows = members.select("archive", "export_date").distinct().orderBy("export_date", "archive").collect()
    return [r["archive"] for r in rows]


def archives_latest(members: DataFrame) -> str:
    return archives_by_date(members)[-1]


# Reference SQL of the manifest jobs over the member and registry tables.
ARCHIVE_MANIFEST_SQL = """
select archive,
       cast(dense_rank() over (order by export_date, archive) as int) as archive_ord,
       member,
       rank() over (partition by archive order by member_ord) as member_ord,
       size
from export_members
"""

REJECT_NON_XML_SQL = """
select archive, member, size from export_members where not suffix(member, '.xml')
"""

ROUTE_MEMBERS_SQL = """
select m.archive, m.member,
       min_by(s.element, s.registry_ord) as "table",
       cast(min(s.registry_ord) as int) as table_ord
from export_members m
left join (select distinct registry_ord, root, element from spec_fields) s
  on starts_with(m.member, s.root)
group by m.archive, m.member
"""
