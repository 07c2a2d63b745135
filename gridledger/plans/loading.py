"""Jobs over the export members and the staged scan: manifest, routing, checks,
casts and the typed, key-deduplicated tables.

Each job takes ``(spark, data_dir)``.  Jobs that need parsed rows read the scan
staged by the warehouse load (``raw``), so XML is parsed once per source, not once
per job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions.casts import boolean_sql, date_sql, datetime_sql, floating_sql, integer_long_sql
from ..operators.conform import PROVENANCE, table_rows
from ..operators.dedup import first_per_key, insert_ignore
from ..operators.validate import envelope_findings, field_findings, field_values, typed_field_values
from ..session import read_registry, read_source
from ..sources import members as M
from ..sources.census import ars_to_ags as ars_to_ags_expr, census_constraints, census_csv_scan as census_scan
from .warehouse import DEFAULT_THREADS, Warehouse, good, warehouse_for

FINDING_OUT = ("archive", "member", "row", "kind", "field", "value")


def _members(spark, data_dir):
    return read_source(spark, data_dir, "export_members")


# -- manifest and routing ------------------------------------------------------

def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.archive_manifest(_members(spark, data_dir))


def route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = read_registry(spark, data_dir)
    return M.route_members(_members(spark, data_dir), reg).select("archive", "member", "table", "table_ord")


def reject_non_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.reject_non_xml(_members(spark, data_dir))


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = read_registry(spark, data_dir)
    return M.archive_coverage(_members(spark, data_dir), reg)


def load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    reg = read_registry(spark, data_dir)
    return M.load_order(_members(spark, data_dir), reg)


def member_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, bytes, parsed rows and largest member per (archive, table)."""
    wh = warehouse_for(spark, data_dir)
    sizes = (
        M.loadable_members(_members(spark, data_dir), wh.registry, keep_content=False)
        .groupBy("archive", "table")
        .agg(
            F.count(F.lit(1)).alias("members"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest_member_bytes"),
        )
    )
    rows = wh.raw().where(F.col("row").isNotNull()).groupBy("archive", "table").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.join(rows, ["archive", "table"], "left").select(
        "archive",
        "table",
        "members",
        "bytes",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "largest_member_bytes",
    )


# -- scan ----------------------------------------------------------------------

def xml_scan(spark: SparkSession, data_dir: str, table: str = "EinheitSolar") -> DataFrame:
    """Rows of one table as text: provenance, every spec field, and the row's problems."""
    wh = warehouse_for(spark, data_dir)
    spec = wh.spec(table)
    rows = table_rows(wh.raw(), spec)
    return rows.select(
        *PROVENANCE, "tag", *[F.col("fields")[f.name].alias(f.name) for f in spec.fields], "problems"
    )


def archive_scan(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """One whole export (the latest, or ``archive``) read into typed frames for all
    tables at once; returns per table the rows read and the good rows."""
    wh = warehouse_for(spark, data_dir)
    if archive is None:
        archive = M.archives_latest(_members(spark, data_dir))
    frames = typed_frames(wh, archive)

    def summary(item):
        name, df = item
        r = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("_bad")).alias("good")).first()
        return (archive, name, r["n"], r["good"])

    with ThreadPoolExecutor(DEFAULT_THREADS) as pool:
        rows = list(pool.map(summary, frames.items()))
    return spark.createDataFrame(rows, "archive string, table string, rows bigint, good_rows bigint")


def typed_frames(wh: Warehouse, archive: str) -> dict[str, DataFrame]:
    """Typed rows (spec columns, provenance and ``_bad``) of every table of one export."""
    return {
        s.element: wh.typed(s.element).where(F.col("archive") == archive) for s in wh.registry
    }


def field_text(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return field_values(wh.raw()).select("archive", "member", "row", "field", "value")


def row_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    keys = F.create_map(*[x for t in wh.registry.keyed() for x in (F.lit(t.element), F.lit(t.primary_key))])
    return wh.raw().where(F.col("row").isNotNull()).select(
        "archive", "member", "member_ord", "row", "table", F.col("fields")[keys[F.col("table")]].alias("key")
    )


def conform_columns(spark: SparkSession, data_dir: str, table: str = "Katalogwert") -> DataFrame:
    """Rows of a table as text in spec column order, whatever the XML field order."""
    wh = warehouse_for(spark, data_dir)
    spec = wh.spec(table)
    rows = table_rows(wh.raw(), spec).where(F.col("tag") == spec.element)
    return rows.select(*[F.col("fields")[f.name].alias(f.name) for f in spec.fields], "archive", "member")


def append_parts(spark: SparkSession, data_dir: str, table: str = "EinheitenAenderungNetzbetreiberzuordnung") -> DataFrame:
    """Good rows of the keyless change table across members and exports, duplicates kept."""
    wh = warehouse_for(spark, data_dir)
    return good(wh, table).select(
        "EinheitMastrNummer",
        "NetzbetreiberMastrNummerAlt",
        "NetzbetreiberMastrNummerNeu",
        "ArtDerAenderung",
        "Netzbetreiberzuordnungsaenderungsdatum",
        "archive",
    )


# -- checks --------------------------------------------------------------------

def validate_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return envelope_findings(wh.raw()).select(*FINDING_OUT)


def validate_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return field_findings(wh.raw()).select(*FINDING_OUT)


def cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return wh.findings().where(F.col("kind") == "cast").select(*FINDING_OUT)


def _typed_values(wh: Warehouse, types: tuple[str, ...]) -> DataFrame:
    return typed_field_values(wh.raw(), wh.registry, types).select(
        "archive", "member", "row", "field", F.col("value").alias("text"), "xsd"
    )


def cast_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return _typed_values(wh, ("boolean",)).select(
        "archive", "member", "row", "field", "text", F.expr(boolean_sql("text")).alias("value")
    )


def cast_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    v = _typed_values(wh, ("date", "dateTime"))
    return v.select(
        "archive", "member", "row", "field", "text",
        F.when(F.col("xsd") == "date", F.expr(date_sql("text"))).alias("date_value"),
        F.when(F.col("xsd") == "dateTime", F.expr(datetime_sql("text"))).alias("ts_value"),
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    v = _typed_values(wh, ("byte", "short", "int"))
    value = F.expr(
        "CASE " + " ".join(f"WHEN xsd = '{x}' THEN {integer_long_sql('text', x)}" for x in ("byte", "short", "int")) + " END"
    )
    return v.select("archive", "member", "row", "field", "text", value.alias("value"))


def cast_floating(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return _typed_values(wh, ("float",)).select(
        "archive", "member", "row", "field", "text", F.expr(floating_sql("text", "float")).alias("value")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys per keyed register table, and the census lookup's key checks."""
    wh = warehouse_for(spark, data_dir)
    null_keys = wh.findings().where(F.col("kind") == "null_key").groupBy("table").agg(
        F.count(F.lit(1)).alias("null_keys")
    )
    tables = spark.createDataFrame([(s.element,) for s in wh.registry.keyed()], "table string")
    register = tables.join(null_keys, "table", "left").select(
        "table",
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.lit(0).cast("bigint").alias("duplicate_keys"),
        F.lit(0).cast("bigint").alias("null_names"),
        F.lit(0).cast("bigint").alias("bad_counts"),
    )
    census = census_constraints(read_source(spark, data_dir, "census_flat")).select(
        F.lit("Zensus2022").alias("table"),
        F.lit(0).cast("bigint").alias("null_keys"),
        "duplicate_keys",
        "null_names",
        "bad_counts",
    )
    return register.unionByName(census)


# -- keyed tables ----------------------------------------------------------------

def dedup_first_wins(spark: SparkSession, data_dir: str, table: str = "Marktakteur") -> DataFrame:
    """First good row per key in load order, with the export and member it came from."""
    wh = warehouse_for(spark, data_dir)
    key = wh.spec(table).primary_key
    return first_per_key(good(wh, table), key).select(
        key, "DatumLetzeAktualisierung", "Firmenname", "archive", "member"
    )


def insert_ignore_job(spark: SparkSession, data_dir: str, table: str = "EinheitStromSpeicher") -> DataFrame:
    """Stored: first good rows of the earliest export.  Incoming: the next export's
    first good rows, appended only for keys not stored yet."""
    wh = warehouse_for(spark, data_dir)
    key = wh.spec(table).primary_key
    archives = M.archives_by_date(_members(spark, data_dir))
    rows = good(wh, table)
    stored = first_per_key(rows.where(F.col("archive") == archives[0]), key).withColumn("from_later", F.lit(False))
    incoming = first_per_key(rows.where(F.col("archive").isin(archives[1:])), key).withColumn("from_later", F.lit(True))
    added = insert_ignore(stored.select(key), incoming, key)
    return stored.unionByName(added).select(key, "DatumLetzteAktualisierung", "Bruttoleistung", "from_later")


def loaded_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table after loading all exports: spec columns in spec order."""
    wh = warehouse_for(spark, data_dir)
    return wh.table(table)


def load_katalogwert(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "Katalogwert")


def load_marktrolle(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "Marktrolle")


def load_einheit_kernkraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "EinheitKernkraft")


def load_geloeschte_marktakteure(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "GeloeschterUndDeaktivierterMarktakteur")


def load_lokation(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "Lokation")


def load_netzbetreiber_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return loaded_table(spark, data_dir, "EinheitenAenderungNetzbetreiberzuordnung")


# -- census ----------------------------------------------------------------------

def ars_to_ags(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_source(spark, data_dir, "census_flat").select(F.col("variable_attribute_code").alias("ars")).distinct()
    return c.select("ars", ars_to_ags_expr(F.col("ars")).alias("ags"))


def census_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_scan(read_source(spark, data_dir, "census_flat"))


def census_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked census lookup, as stored by the warehouse load (replaced on rerun)."""
    wh = warehouse_for(spark, data_dir)
    return wh.census()
