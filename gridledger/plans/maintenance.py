"""Warehouse maintenance and delivery: loads, table creation, statistics,
compaction, portable types, exports, incremental and resumable loads."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..session import new_run_dir, read_registry, read_source
from ..sources.census import CENSUS_SCHEMA, CENSUS_TABLE
from ..sources.members import archives_by_date, load_order as member_load_order
from ..spec import Registry, spark_type_name
from .warehouse import (
    DEFAULT_THREADS, Warehouse, create_tables, load_warehouse, publish, shared_warehouse_root, stored_counts, warehouse_for,
)


# -- loads -----------------------------------------------------------------------

def load_warehouse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every export into an empty warehouse and report rows read, stored,
    dropped as duplicates and quarantined per table.

    When the shared warehouse of these sources does not exist yet, the load builds
    it, so later queries read its tables; otherwise a new folder is loaded."""
    registry = read_registry(spark, data_dir)
    shared = shared_warehouse_root(spark, data_dir)
    root = shared if not Warehouse(spark, shared, registry).is_complete() else new_run_dir(spark, "load")
    wh = load_warehouse(
        spark,
        read_source(spark, data_dir, "export_members"),
        registry,
        root,
        census_flat=read_source(spark, data_dir, "census_flat"),
    )
    return wh.report()


def incremental_load(spark: SparkSession, data_dir: str, table: str = "EinheitSolar") -> DataFrame:
    """Load the exports one after another into one table (earliest first), then load
    the latest export a second time; stored rows never change and the rerun adds
    nothing.  Returns each stored key with its update time and supplying export."""
    registry = read_registry(spark, data_dir).subset([table])
    members = read_source(spark, data_dir, "export_members")
    archives = archives_by_date(members)
    root = new_run_dir(spark, "incremental")
    wh = None
    for a in archives + archives[-1:]:
        wh = load_warehouse(spark, members.where(F.col("archive") == a), registry, root)
    key = registry.get(table).primary_key
    return wh.stored(table).select(key, "DatumLetzteAktualisierung", F.col("_export_date").alias("first_export"))


def resumable_load(
    spark: SparkSession,
    members: DataFrame,
    registry: Registry,
    root: str,
    census_flat: DataFrame | None = None,
    stop_after: int | None = None,
) -> Warehouse:
    """Load the members that no finished load has read yet; the others are not parsed again.

    ``stop_after`` loads only the first n of them in load order (a run that stops early).
    Rows count as stored once their whole load is published, so nothing of an interrupted
    load is ever seen or kept."""
    if stop_after is not None:
        wh = Warehouse(spark, root, registry)
        key = ["archive", "member"]
        pending = members.join(wh.members().select(*key), key, "left_anti") if wh.loads() else members
        first = member_load_order(pending, registry).where(F.col("load_pos") <= stop_after)
        members = pending.join(first.select(*key), key, "left_semi")
    return load_warehouse(spark, members, registry, root, census_flat=census_flat, skip_loaded=True)


def resume_interrupted_load(spark: SparkSession, data_dir: str, stop_after: int | None = None) -> DataFrame:
    """A load stopped after ``stop_after`` members (default: half of them), then
    restarted; the final stored row counts equal an uninterrupted load."""
    registry = read_registry(spark, data_dir)
    members = read_source(spark, data_dir, "export_members")
    root = new_run_dir(spark, "resume")
    if stop_after is None:
        stop_after = max(member_load_order(members, registry).count() // 2, 1)
    resumable_load(spark, members, registry, root, stop_after=stop_after)
    wh = resumable_load(spark, members, registry, root)
    counts = stored_counts(wh, registry.elements)
    return spark.createDataFrame([(t, counts[t]) for t in registry.elements], "table string, rows_stored bigint")


# -- tables and catalog ------------------------------------------------------------

def table_columns(registry: Registry, spark: SparkSession) -> DataFrame:
    rows = [
        (t.element, i + 1, f.name, spark_type_name(f.xsd), t.primary_key)
        for t in registry
        for i, f in enumerate(t.fields)
    ]
    return spark.createDataFrame(rows, "table string, position int, column string, spark_type string, primary_key string")


def register_catalog(wh: Warehouse, database: str) -> None:
    """Register the warehouse tables in the session catalog: as external Parquet tables with
    the key as a table property, or, where several loads have added to one, as views."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{wh.root}/catalog'")
    for t in wh.registry:
        paths = wh.table_paths(t.element)
        if len(paths) > 1:
            names = ", ".join(f"`{f.name}`" for f in t.fields)
            parts = " UNION ALL ".join(f"SELECT {names} FROM parquet.`{p}`" for p in paths)
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{t.element}` AS {parts}")
            continue
        cols = ", ".join(f"`{f.name}` {spark_type_name(f.xsd)}" for f in t.fields)
        props = f"TBLPROPERTIES ('primary_key' = '{t.primary_key}')" if t.primary_key else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{t.element}` ({cols}) USING parquet LOCATION '{paths[0]}' {props}")


def create_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create every registry table (twice, to show it is idempotent) in a new
    warehouse and catalog database; returns the created columns and types."""
    registry = read_registry(spark, data_dir)
    wh = Warehouse(spark, new_run_dir(spark, "create"), registry)
    database = f"gridledger_{uuid.uuid4().hex[:8]}"
    for _ in range(2):
        wh = create_tables(wh)
        register_catalog(wh, database)
    created = spark.catalog.listTables(database)
    if len(created) != len(registry):
        raise RuntimeError(f"expected {len(registry)} tables, found {len(created)}")
    return table_columns(registry, spark)


def _database(wh: Warehouse) -> str:
    """A catalog database for the present state of the warehouse; each publication gives a new one."""
    return f"gridledger_{wh.root.rstrip('/').rsplit('-', 1)[-1][:16]}_{wh.published()[-1].number}"


def analyze_tables(spark: SparkSession, data_dir: str, table: str = "EinheitWind") -> DataFrame:
    """Store column statistics with a loaded table (``ANALYZE TABLE``) and return per
    column the row count, NULL count and minimum and maximum as text."""
    wh = warehouse_for(spark, data_dir)
    db = _database(wh)
    register_catalog(wh, db)
    spark.sql(f"ANALYZE TABLE `{db}`.`{table}` COMPUTE STATISTICS FOR ALL COLUMNS")
    spec = wh.spec(table)
    df = spark.table(f"`{db}`.`{table}`")
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(spec.fields):
        c = F.col(f"`{f.name}`")
        aggs += [
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.min(c).cast("string").alias(f"lo{i}"),
            F.max(c).cast("string").alias(f"hi{i}"),
        ]
    stats = df.agg(*aggs)
    parts = ", ".join(f"'{f.name}', n{i}, lo{i}, hi{i}" for i, f in enumerate(spec.fields))
    return stats.select(
        F.expr(f"stack({len(spec.fields)}, {parts}) as (column, nulls, min_text, max_text)"), "rows"
    ).select("column", "rows", F.col("nulls").cast("bigint").alias("nulls"), "min_text", "max_text")


def multiset_digest(df: DataFrame) -> DataFrame:
    """(rows, sum of row hashes): equal for equal multisets of rows."""
    h = F.xxhash64(*[x for c in df.columns for x in (F.col(f"`{c}`"), F.col(f"`{c}`").isNull())])
    return df.agg(F.count(F.lit(1)).alias("rows"), F.sum(h.cast("decimal(38,0)")).alias("digest"))


FILE_BYTES = 128 << 20


def compacted(wh: Warehouse, file_bytes: int = FILE_BYTES) -> tuple[Warehouse, DataFrame]:
    """Rewrite each stored table into key-ordered files of about ``file_bytes``, as measured on
    the present ones, then publish the new files in place of the old.

    Nothing that is being read is overwritten, and a table whose rows don't come out the same
    isn't published.  Returns the warehouse, which reads the new files, and a report."""
    spark, run = wh.spark, uuid.uuid4().hex[:12]

    def one(spec):
        src = wh.stored(spec.element)
        before = multiset_digest(src).first()
        files = spark.read.format("binaryFile").load(wh.table_paths(spec.element)).select("length")
        n = max(1, -(-(files.agg(F.sum("length")).first()[0] or 0) // file_bytes))
        ordered = src.repartition(n)
        if spec.primary_key:
            ordered = src.repartitionByRange(n, spec.primary_key).sortWithinPartitions(spec.primary_key)
        path = wh.run_path(run, f"tables/{spec.element}")
        ordered.write.parquet(path)
        after = multiset_digest(spark.read.schema(src.schema).parquet(path)).first()
        return (spec.element, before["rows"], after["rows"], before == after)

    with ThreadPoolExecutor(DEFAULT_THREADS) as pool:
        rows = list(pool.map(one, [s for s in wh.registry if wh.table_paths(s.element)]))
    report = spark.createDataFrame(rows, "table string, rows_before bigint, rows_after bigint, same_contents boolean")
    return publish(wh, run, "compaction", [t for t, _, _, same in rows if same], replaces=True), report


def compact_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tables of the shared warehouse; all later jobs read the new files."""
    return compacted(warehouse_for(spark, data_dir))[1]


# -- portable types and exports ------------------------------------------------------

def portable(df: DataFrame) -> DataFrame:
    """Lower columns to integer, real and text: booleans to 1/0, integers to bigint,
    floats to double, dates to 'YYYY-MM-DD', timestamps to 'YYYY-MM-DD HH:MM:SS.ffffff'."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType
        if isinstance(t, T.BooleanType):
            c = c.cast("bigint")
        elif isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            c = c.cast("bigint")
        elif isinstance(t, (T.FloatType, T.DoubleType)):
            c = c.cast("double")
        elif isinstance(t, T.DecimalType):
            c = c.cast("decimal(20,0)") if t.scale == 0 else c.cast("double")
        elif isinstance(t, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def portable_types(spark: SparkSession, data_dir: str, table: str = "EinheitKernkraft") -> DataFrame:
    wh = warehouse_for(spark, data_dir)
    return portable(wh.table(table)).select(
        "EinheitMastrNummer", "Hausnummer", "Bruttoleistung", "Inbetriebnahmedatum",
        "DatumLetzteAktualisierung", "FernsteuerbarkeitNb",
    )


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
    "multiLine": "true",
}


def _schema_of(wh: Warehouse, name: str) -> T.StructType:
    if name == CENSUS_TABLE:
        return T.StructType.fromDDL(CENSUS_SCHEMA)
    return wh.spec(name).schema()


def _export(wh: Warehouse, fmt: str, out_root: str) -> DataFrame:
    spark = wh.spark

    def one(name: str):
        schema = _schema_of(wh, name)
        src = wh.table(name)
        path = f"{out_root}/{name}"
        writer = src.write.mode("errorifexists")
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(path)
            spark.createDataFrame([(schema.json(),)], "schema string").coalesce(1).write.text(
                f"{out_root}/_schemas/{name}"
            )
            back = spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
        else:
            writer.parquet(path)
            back = spark.read.schema(schema).parquet(path)
        a, b = multiset_digest(src).first(), multiset_digest(back).first()
        if (a["rows"], a["digest"]) != (b["rows"], b["digest"]):
            raise RuntimeError(f"{fmt} export of {name} does not read back equal")
        return (name, b["rows"])

    with ThreadPoolExecutor(DEFAULT_THREADS) as pool:
        rows = list(pool.map(one, wh.element_names()))
    return spark.createDataFrame(rows, "table string, rows_written bigint")


def export_csv(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every stored table as CSV (one folder per table) with its schema alongside;
    each export is read back and checked equal to the stored rows."""
    wh = warehouse_for(spark, data_dir)
    return _export(wh, "csv", out_root or new_run_dir(spark, "csv"))


def export_parquet(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every stored table as Parquet (one folder per table), read back and checked."""
    wh = warehouse_for(spark, data_dir)
    return _export(wh, "parquet", out_root or new_run_dir(spark, "parquet"))


def export_jdbc(spark: SparkSession, data_dir: str, url: str, properties: dict | None = None,
                batchsize: int = 10000, partitions: int | None = None) -> DataFrame:
    """Copy every stored table into the database at ``url`` with portable column
    types; each task writes its partition in batches.  Returns rows written."""
    wh = warehouse_for(spark, data_dir)
    props = dict(properties or {})
    out = []
    for name in wh.element_names():
        df = portable(wh.table(name))
        if partitions:
            df = df.repartition(partitions)
        df.write.option("batchsize", batchsize).jdbc(url, f'"{name}"', properties=props)
        n = spark.read.jdbc(url, f'"{name}"', properties=props).count()
        out.append((name, n))
    return spark.createDataFrame(out, "table string, rows_written bigint")
