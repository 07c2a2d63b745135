"""The register load: members -> scan -> typed rows -> first-wins keys -> published tables.

Layout of a warehouse folder (all Parquet):

``runs/<id>/raw/table=<T>``    parsed scan rows of one load, as text
``runs/<id>/typed/<T>``        the same rows typed, each with all that is wrong with it
``runs/<id>/findings``         every check result (envelope, fields, casts, NULL keys)
``runs/<id>/tables/<T>``       the rows that the load adds to the stored table: spec columns
                               and provenance (_archive, _member, _row and their order)
``runs/<id>/reports/*``        members read, faults of archives, coverage findings, bad census rows, the per-table
                               load report, column statistics
``_published``                 the tables that each finished run adds to or replaces

Every load writes into a new run folder.  Its rows count as stored once the run is
published, which takes one small file for all tables together; what an interrupted load
leaves behind is never read.  A stored table is what the published runs have added since the
last one that replaced it.

Each keyed table keeps the first good row per key in load order (export date,
archive, member position, row position), and only keys not stored yet are appended
(insert-ignore), so stored rows never change and a later export adds only new
keys.  The keyless table appends every good row.  Tables are independent, so
their jobs are submitted from a small thread pool and share the cluster.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import DataFrame, Observation, Row, SparkSession, functions as F, types as T

from ..functions.casts import quoted, sql_str
from ..operators.conform import table_rows, typed_rows, typed_schema
from ..operators.dedup import first_per_key, insert_ignore
from ..session import apply_recommended_conf, input_fingerprint, path_exists, read_registry, read_source, work_root
from ..sources.archives import unreadable_archives
from ..sources.census import CENSUS_SCHEMA, CENSUS_TABLE, census_load
from ..sources.members import archive_coverage, as_members, is_xml, loadable_members, reject_non_xml, route_members
from ..sources.xmlscan import PART_BYTES, SCAN_SCHEMA, numbered_rows, part_offsets, scan_members
from ..spec import GENERATING_UNIT_TABLES, Registry, TableSpec

REPORT_SCHEMA = "table string, rows_read bigint, rows_stored bigint, duplicates_dropped bigint, bad_rows bigint"
STATISTICS_SCHEMA = "table string, column string, rows bigint, nulls bigint, min_text string, max_text string"
FINDINGS_SCHEMA = (
    "table string, archive_ord bigint, archive string, member_ord bigint, member string, row bigint, "
    "kind string, field string, value string"
)
MEMBERS_SCHEMA = "archive_ord bigint, archive string, member_ord bigint, export_date date, member string, size bigint, table string"
LOG_SCHEMA = (
    "number bigint, run string, kind string, table string, replaces boolean, archive_ord bigint, "
    "has_parts boolean, finished timestamp"
)
STORED_PROVENANCE = {
    "_archive_ord": "archive_ord", "_archive": "archive", "_export_date": "export_date",
    "_member_ord": "member_ord", "_member": "member", "_row": "row",
}
MEMBER_KEY = ["archive_ord", "archive", "member_ord"]
#: Tables planned at the same time; wide ones take much of the driver's memory.
DEFAULT_THREADS = 6


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    registry: Registry

    # What was published when this handle was first read: one row per run (``table`` NULL)
    # and one per table that the run adds to or replaces.
    log: list[Row] | None = None

    # -- published runs -----------------------------------------------------
    @property
    def done_path(self) -> str:
        return f"{self.root}/_published"

    def published(self) -> list[Row]:
        if self.log is None:
            known = path_exists(self.spark, self.done_path)
            rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.done_path).collect() if known else []
            self.log = sorted(rows, key=lambda r: (r.number, r.run))
        return self.log

    def loads(self) -> list[Row]:
        return [r for r in self.published() if r.kind == "load" and r.table is None]

    def is_complete(self) -> bool:
        return bool(self.loads())

    def run_path(self, run: str, name: str) -> str:
        return f"{self.root}/runs/{run}/{name}"

    def table_paths(self, element: str) -> list[str]:
        """Folders of a stored table: the last one that replaced it, and those added since."""
        paths: list[str] = []
        for r in self.published():
            if r.table == element:
                paths = [*([] if r.replaces else paths), self.run_path(r.run, f"tables/{element}")]
        return paths

    def _staged(self, name: str, schema: T.StructType | str) -> DataFrame:
        """What all loads have staged under ``name``, without archives withdrawn since."""
        withdrawn = [(r.number, r.archive_ord) for r in self.published() if r.kind == "withdrawal" and r.table is None]

        def hidden(load):
            return [a for number, a in withdrawn if number >= load.number]

        frames = []
        for (gone, has_parts), loads in groupby(self.loads(), key=lambda r: (hidden(r), bool(r.has_parts) and name == "raw")):
            runs = [r.run for r in loads]
            df = self.spark.read.schema(schema).parquet(*(self.run_path(r, name) for r in runs))
            if has_parts:
                df = numbered_rows(df, self.spark.read.parquet(*(self.run_path(r, "parts") for r in runs)))
            frames.append(df.where(~F.col("archive_ord").isin(gone)) if gone else df)
        return reduce(DataFrame.unionByName, frames)

    # -- readers ------------------------------------------------------------
    def raw(self) -> DataFrame:
        return self._staged("raw", SCAN_SCHEMA)

    def typed(self, element: str) -> DataFrame:
        return self._staged(f"typed/{element}", typed_schema(self.spec(element)))

    def findings(self) -> DataFrame:
        return self._staged("findings", FINDINGS_SCHEMA)

    def members(self) -> DataFrame:
        """The members that were loaded, with the table each went to."""
        return self._staged("reports/members", MEMBERS_SCHEMA)

    def spec(self, element: str) -> TableSpec:
        return self.registry.get(element)

    def _table(self, element: str, schema: T.StructType | str) -> DataFrame:
        paths = self.table_paths(element)
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self, element: str) -> DataFrame:
        return self._table(element, CENSUS_SCHEMA if element == CENSUS_TABLE else self.spec(element).schema())

    def stored(self, element: str) -> DataFrame:
        """A stored table with its provenance columns (``STORED_PROVENANCE``)."""
        schema = self.spec(element).schema()
        for name, t in zip(STORED_PROVENANCE, (T.LongType(), T.StringType(), T.DateType(), T.LongType(), T.StringType(), T.LongType())):
            schema = schema.add(name, t)
        return self._table(element, schema)

    def census(self) -> DataFrame:
        return self.table(CENSUS_TABLE)

    def report(self) -> DataFrame:
        """The report of the latest load."""
        return self.spark.read.schema(REPORT_SCHEMA).parquet(self.run_path(self.loads()[-1].run, "reports/load"))

    def statistics(self) -> DataFrame:
        """Rows, NULLs, minimum and maximum of every column that loads have stored, as observed
        while they wrote.  Rows that a withdrawal took back are still counted."""
        each = self.spark.read.schema(STATISTICS_SCHEMA).parquet(*(self.run_path(r.run, "reports/statistics") for r in self.loads()))
        numeric = {(t.element, f.name) for t in self.registry for f in t.fields if isinstance(f.spark_type, T.NumericType)}
        names = ", ".join(sql_str(f"{t}.{c}") for t, c in sorted(numeric)) or "NULL"
        value = f"named_struct('number', CASE WHEN concat(table, '.', column) IN ({names}) THEN CAST({{0}} AS DOUBLE) END, 'text', {{0}})"
        return each.groupBy("table", "column").agg(
            F.sum("rows").alias("rows"),
            F.sum("nulls").alias("nulls"),
            F.expr(f"(min({value.format('min_text')}) FILTER (WHERE min_text IS NOT NULL)).text AS min_text"),
            F.expr(f"(max({value.format('max_text')}) FILTER (WHERE max_text IS NOT NULL)).text AS max_text"),
        )

    def units(self, *columns: str, tables=GENERATING_UNIT_TABLES) -> DataFrame:
        """Stored rows of the generating-unit tables with ``table`` and the given columns
        (matched by name; a table lacking a column gives NULL of the common type)."""
        frames = []
        for t in tables:
            spec = self.spec(t)
            df = self.table(t)
            cols = [F.lit(t).alias("table")]
            for c in columns:
                cols.append(F.col(c) if c in spec.field_names else F.lit(None).alias(c))
            frames.append(df.select(*cols))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def element_names(self) -> list[str]:
        return self.registry.elements + [CENSUS_TABLE]



# -- building blocks ---------------------------------------------------------

def withdrawal(number: int, run: str, archive_ord: int) -> Row:
    """Log entry that hides an archive from what was staged up to run ``number``."""
    return Row(number=number, run=run, kind="withdrawal", table=None, replaces=False, archive_ord=archive_ord, has_parts=False)


def publish(
    wh: Warehouse, run: str, kind: str, tables: list[str], replaces: bool = False,
    archive_ord: int | None = None, has_parts: bool = False, refused: list[int] = (),
) -> Warehouse:
    """Make the tables of a finished run readable, all at once, and open the warehouse anew.
    Archives that a load has refused count as withdrawn from it."""
    number = max((r.number for r in wh.published()), default=0) + 1
    rows = [(number, run, kind, t, replaces or t == CENSUS_TABLE, archive_ord, has_parts) for t in [None, *tables]]
    rows += [tuple(withdrawal(number, run, a)) for a in refused]
    log = wh.spark.createDataFrame(rows, LOG_SCHEMA.rpartition(", ")[0]).withColumn("finished", F.current_timestamp())
    log.coalesce(1).write.mode("append").parquet(wh.done_path)
    return Warehouse(wh.spark, wh.root, wh.registry)


def create_tables(wh: Warehouse, threads: int = DEFAULT_THREADS) -> Warehouse:
    """Create every registry table as an empty typed Parquet table unless it exists, so
    tables without rows exist too; creating twice changes nothing."""
    run = uuid.uuid4().hex[:12]
    missing = [s for s in wh.registry if not wh.table_paths(s.element)]

    def make(spec: TableSpec):
        wh.stored(spec.element).write.parquet(wh.run_path(run, f"tables/{spec.element}"))

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(make, missing))
    return publish(wh, run, "create", [s.element for s in missing]) if missing else wh


def observed_write(df: DataFrame, path: str, **measures: str) -> dict:
    """Write ``df`` and return SQL aggregates over the rows written, without reading them again."""
    seen = Observation()
    df.observe(seen, *(F.expr(sql).alias(name) for name, sql in measures.items())).write.parquet(path)
    return seen.get


def column_statistics(spec: TableSpec) -> str:
    """SQL for the NULLs, minimum and maximum of every column, as one JSON text."""
    each = (
        f"named_struct('nulls', count_if({c} IS NULL), 'lo', CAST(min({c}) AS STRING), 'hi', CAST(max({c}) AS STRING))"
        for c in map(quoted, spec.field_names)
    )
    return f"to_json(array({', '.join(each)}))"


def good(wh: Warehouse, element: str) -> DataFrame:
    """Good typed rows of a table from all loads, with provenance."""
    return wh.typed(element).where(~F.col("_bad"))


def new_rows(before: Warehouse, rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows a load appends to a table: for a keyed table, the first good row per key
    in load order whose key is not stored yet (insert-ignore); for the keyless table,
    every good row of members not loaded before.  With exports ordered by date, first-wins
    over all incoming exports followed by one anti join equals appending export after export."""
    rows = rows.where(~F.col("_bad"))
    if spec.primary_key:
        rows = first_per_key(rows, spec.primary_key)
        if before.table_paths(spec.element):
            rows = insert_ignore(before.table(spec.element), rows, spec.primary_key)
    elif before.loads():
        rows = rows.join(before.members().select(*MEMBER_KEY), MEMBER_KEY, "left_anti")
    return as_stored(rows, spec)


def as_stored(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.selectExpr(*map(quoted, spec.field_names), *(f"{c} AS {name}" for name, c in STORED_PROVENANCE.items()))


def stage_typed(own: Warehouse, raw: DataFrame, spec: TableSpec, boolean_mode: str) -> tuple[int, int]:
    """Stage a table's rows typed, each with its problems; returns the rows read and the bad ones."""
    rows = typed_rows(table_rows(raw, spec), spec, boolean_mode)
    read = observed_write(rows, own.run_path(own.loads()[0].run, f"typed/{spec.element}"), n="count(1)", bad="count_if(_bad)")
    return read.get("n", 0), read.get("bad", 0)


def add_rows(before: Warehouse, own: Warehouse, spec: TableSpec) -> tuple[int, list[tuple]]:
    """Write the rows that a load adds to a table; returns their number and column statistics."""
    added = new_rows(before, own.typed(spec.element), spec)
    path = own.run_path(own.loads()[0].run, f"tables/{spec.element}")
    stored = observed_write(added, path, n="count(1)", columns=column_statistics(spec))
    n = stored.get("n", 0)
    columns = json.loads(stored["columns"]) if n else [{"nulls": 0}] * len(spec.fields)
    return n, [(spec.element, f.name, n, c["nulls"], c.get("lo"), c.get("hi")) for f, c in zip(spec.fields, columns)]


FINDING = ["table", "archive_ord", "archive", "member_ord", "member", "row"]


def load_findings(own: Warehouse) -> DataFrame:
    """Every finding of a load: those of members from the scan's markers, those of rows from
    the typed tables, of which only the problems are read."""
    markers = own.raw().where(F.col("row").isNull()).select(*FINDING, F.inline("problems"), F.lit(None).cast("string").alias("value"))
    frames = [markers.distinct()]  # each part of a very large member reports the same
    for s in own.registry:
        rows = own.typed(s.element).where(F.size("_problems") > 0)
        frames.append(rows.select(F.lit(s.element).alias("table"), *FINDING[1:], F.inline("_problems")))
    return reduce(DataFrame.unionByName, frames)


#: What is wrong with a whole member; other findings of members leave their rows good.
MEMBER_FAULTS = ("malformed", "damaged", "wrong_root")


def first_faults(members: DataFrame, findings: DataFrame, registry: Registry) -> DataFrame:
    """``(archive_ord, fault, member, table)``: the first fault of each archive that has one.

    In this order: an unreadable archive; by position in the archive, members of no table and
    others that aren't XML; in registry order, tables without a member; by table and position,
    members that can't be read or hold a bad row.  One aggregation compares them all."""
    order = F.create_map(*[x for t in registry for x in (F.lit(t.element), F.lit(t.order))])

    def faults(rows, step, fault, first, second=F.lit(0), member=F.lit(None), table=F.lit(None)):
        place = [F.lit(step).alias("step"), first.cast("long").alias("first"), second.cast("long").alias("second")]
        found = [F.lit(fault).alias("fault"), member.cast("string").alias("member"), table.cast("string").alias("table")]
        return rows.select("archive_ord", F.struct(*place, *found).alias("f"))

    routed = route_members(members.where(F.col("member").isNotNull()), registry, keep_content=True).drop("content")
    wanted = routed.select("archive_ord").distinct().select("archive_ord", F.explode(F.array(*map(F.lit, registry.elements))).alias("table"))
    missing = wanted.join(routed.select("archive_ord", "table").distinct(), ["archive_ord", "table"], "left_anti")
    bad = findings.where(F.col("row").isNotNull() | F.col("kind").isin(*MEMBER_FAULTS))
    at, member, table = F.col("member_ord"), F.col("member"), F.col("table")
    found = [
        faults(members.where(member.isNull()), 0, "unreadable", F.lit(0)),
        faults(routed.where(table.isNull()), 1, "no_spec", at, member=member),
        faults(routed.where(table.isNotNull() & ~is_xml()), 1, "not_xml", at, member=member, table=table),
        faults(missing, 2, "no_member", order[table], table=table),
        faults(bad, 3, "bad_member", order[table], at, member, table),
    ]
    return reduce(DataFrame.unionByName, found).groupBy("archive_ord").agg(F.min("f").alias("f")).select("archive_ord", "f.fault", "f.member", "f.table")


def stored_counts(wh: Warehouse, elements: list[str]) -> dict[str, int]:
    """Stored row count per table, in one job."""
    frames = [wh.table(e).agg(F.lit(e).alias("table"), F.count(F.lit(1)).alias("n")) for e in elements]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return {r["table"]: r["n"] for r in out.collect()}


# -- the load ----------------------------------------------------------------

def load_warehouse(
    spark: SparkSession,
    members: DataFrame,
    registry: Registry,
    root: str,
    census_flat: DataFrame | None = None,
    boolean_mode: str = "xsd",
    threads: int = DEFAULT_THREADS,
    skip_loaded: bool = False,
    strict: bool = False,
    part_bytes: int = PART_BYTES,
) -> Warehouse:
    """Load all exports in ``members`` into the warehouse at ``root``.

    ``members`` has one row per archive member, as a table of exports holds them or as
    ``archive_members`` takes them out of ZIP files.  Bad rows are quarantined (they stay out
    of the tables and are described in ``findings``); unreadable archives, non-XML members and
    members of unknown tables are reported in ``reports/coverage``.  Returns the warehouse; its
    ``report()`` holds one row per table: rows_read, rows_stored, duplicates_dropped, bad_rows,
    all of this load alone, so the rows read are the sum of the other three.  Loading into
    a warehouse that already holds tables appends only keys not stored yet.  With
    ``skip_loaded``, members that an earlier load has read are not parsed again.

    A ``strict`` load stores an archive only if it has no fault at all.  All of them are checked
    before any row is stored, and ``reports/faults`` names the first fault of each refused one.
    """
    apply_recommended_conf(spark)
    before = Warehouse(spark, root, registry)
    before.published()
    run = uuid.uuid4().hex[:12]
    members = as_members(members)
    if skip_loaded and before.loads():
        members = members.join(before.members().select(*MEMBER_KEY), MEMBER_KEY, "left_anti")

    readable = members.where(F.col("member").isNotNull())
    other = reject_non_xml(readable).select("archive", F.lit("non_xml").alias("kind"), "member", F.lit(None).cast("string").alias("table"))
    broken = unreadable_archives(members).selectExpr("archive", "'unreadable' AS kind", "CAST(NULL AS STRING) AS member", "CAST(NULL AS STRING) AS table")
    archive_coverage(readable, registry).unionByName(other).unionByName(broken).write.parquet(before.run_path(run, "reports/coverage"))

    loadable = loadable_members(readable, registry)
    loadable.select(*MEMBER_KEY, "export_date", "member", "size", "table").write.parquet(before.run_path(run, "reports/members"))
    scan_members(loadable, registry, part_bytes=part_bytes).write.partitionBy("table").parquet(before.run_path(run, "raw"))
    own = Warehouse(spark, root, registry, log=[Row(number=0, run=run, kind="load", table=None, replaces=False, archive_ord=None, has_parts=False)])
    raw = own.raw()
    has_parts = bool(raw.where("part > 0").limit(1).count())
    if has_parts:
        part_offsets(raw).write.parquet(own.run_path(run, "parts"))
        own.log = [Row(**own.log[0].asDict() | {"has_parts": True})]
        raw = own.raw()

    specs, tables = list(registry), list(registry.elements)
    refused: list[int] = []
    with ThreadPoolExecutor(threads) as pool:
        read = list(pool.map(lambda s: stage_typed(own, raw, s, boolean_mode), specs))
        load_findings(own).write.parquet(own.run_path(run, "findings"))
        if strict:
            first_faults(members, own.findings(), registry).write.parquet(own.run_path(run, "reports/faults"))
            refused = [r.archive_ord for r in spark.read.parquet(own.run_path(run, "reports/faults")).select("archive_ord").collect()]
            own.log = [*own.log, *(withdrawal(0, run, a) for a in refused)]
        added = list(pool.map(lambda s: add_rows(before, own, s), specs))
    if census_flat is not None:
        tables.append(CENSUS_TABLE)
        good_census, bad_census = census_load(census_flat)
        good_census.write.parquet(own.run_path(run, f"tables/{CENSUS_TABLE}"))
        bad_census.write.parquet(own.run_path(run, "reports/census_bad"))
    report = [(s.element, n, kept, n - bad - kept, bad) for s, (n, bad), (kept, _) in zip(specs, read, added)]
    spark.createDataFrame(report, REPORT_SCHEMA).coalesce(1).write.parquet(own.run_path(run, "reports/load"))
    statistics = [column for _, columns in added for column in columns]
    spark.createDataFrame(statistics, STATISTICS_SCHEMA).coalesce(1).write.parquet(own.run_path(run, "reports/statistics"))
    return publish(before, run, "load", tables, has_parts=has_parts, refused=refused)


def withdraw(wh: Warehouse, archive_ord: int, threads: int = DEFAULT_THREADS) -> tuple[Warehouse, DataFrame]:
    """Take an archive out of the warehouse again, as if it had never been loaded: its rows go,
    and for each key that loses its row the first good one of the remaining archives is stored.

    Returns the warehouse and one row per table: rows_before, rows_removed, rows_restored,
    rows_after.  Tables without a row of the archive stay as they are."""
    run = uuid.uuid4().hex[:12]

    def one(spec: TableSpec):
        stored = wh.stored(spec.element)
        theirs = F.col("_archive_ord") == archive_ord
        n, removed = stored.agg(F.count(F.lit(1)), F.count_if(theirs)).first()
        if not removed:
            return (spec.element, n, 0, 0, n)
        rows = stored.where(~theirs)
        if spec.primary_key:
            open_keys = stored.where(theirs).select(spec.primary_key)
            others = good(wh, spec.element).where(F.col("archive_ord") != archive_ord)
            rows = rows.unionByName(as_stored(first_per_key(others.join(open_keys, spec.primary_key, "left_semi"), spec.primary_key), spec))
        after = observed_write(rows, wh.run_path(run, f"tables/{spec.element}"), n="count(1)").get("n", 0)
        return (spec.element, n, removed, after - (n - removed), after)

    with ThreadPoolExecutor(threads) as pool:
        report = list(pool.map(one, list(wh.registry)))
    changed = [t for t, _, removed, _, _ in report if removed]
    counts = wh.spark.createDataFrame(report, "table string, rows_before bigint, rows_removed bigint, rows_restored bigint, rows_after bigint")
    return publish(wh, run, "withdrawal", changed, replaces=True, archive_ord=archive_ord), counts


def shared_warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the warehouse shared by all queries over the sources in ``data_dir``."""
    # The layout version is part of the name, so a folder in an older layout is never reused.
    return f"{work_root(spark)}/gridledger/warehouse-v3-{input_fingerprint(spark, data_dir)}"


def warehouse_for(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse loaded from the source tables in ``data_dir``, loading it on first use.

    It lives in the shared work folder under a fingerprint of the source files, so
    every query over the same sources reads the same stored tables, and a change
    of the sources starts a new load."""
    apply_recommended_conf(spark)
    registry = read_registry(spark, data_dir)
    root = shared_warehouse_root(spark, data_dir)
    wh = Warehouse(spark, root, registry)
    if wh.is_complete():
        return wh
    return load_warehouse(
        spark,
        read_source(spark, data_dir, "export_members"),
        registry,
        root,
        census_flat=read_source(spark, data_dir, "census_flat"),
    )
