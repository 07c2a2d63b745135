"""Key histories across exports: differences, versions, duplicates, latest rows.

All jobs read the good typed rows of the staged scan (never the XML again) and
work per key: windows and aggregations partitioned by key, joins on key.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..operators.dedup import last_per_key
from ..session import new_run_dir, read_source
from ..sources.members import archives_by_date
from .warehouse import Warehouse, as_stored, good, publish, warehouse_for


def firsts_per_export(wh: Warehouse, table: str) -> DataFrame:
    """The first good row per key within each export (window over (archive, key))."""
    key = wh.spec(table).primary_key
    rows = good(wh, table)
    w = Window.partitionBy("archive", key).orderBy("member_ord", "row")
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _row_hash(spec) -> F.Column:
    """Hash of all spec columns, each with its NULL flag, because xxhash64 skips NULLs."""
    return F.xxhash64(*[x for f in spec.fields for x in (F.col(f"`{f.name}`"), F.col(f"`{f.name}`").isNull())])


def _same_row(spec, left: str, right: str) -> F.Column:
    cond = F.lit(True)
    for f in spec.fields:
        cond = cond & F.col(f"{left}.`{f.name}`").eqNullSafe(F.col(f"{right}.`{f.name}`"))
    return cond


def export_diff(spark: SparkSession, data_dir: str, table: str = "EinheitSolar") -> DataFrame:
    """Keys added, removed or changed between the two latest exports."""
    wh = warehouse_for(spark, data_dir)
    spec = wh.spec(table)
    key = spec.primary_key
    archives = archives_by_date(read_source(spark, data_dir, "export_members"))
    old_a, new_a = archives[-2], archives[-1]
    firsts = firsts_per_export(wh, table).select(*spec.field_names, "archive")
    old = firsts.where(F.col("archive") == old_a).alias("o")
    new = firsts.where(F.col("archive") == new_a).alias("n")
    j = old.join(new, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    change = (
        F.when(F.col(f"o.{key}").isNull(), "added")
        .when(F.col(f"n.{key}").isNull(), "removed")
        .when(~_same_row(spec, "o", "n"), "changed")
    )
    return j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        change.alias("change"),
        F.col("o.DatumLetzteAktualisierung").alias("old_update"),
        F.col("n.DatumLetzteAktualisierung").alias("new_update"),
    ).where(F.col("change").isNotNull())


def unit_version_history(spark: SparkSession, data_dir: str, table: str = "EinheitWind") -> DataFrame:
    """Every distinct version of each key across exports with its validity interval.

    Per key, the exports are ordered by date; a version starts where the row
    differs from the key's row in the previous export (or the key was absent
    there) and ends at the next export with a different row or no row."""
    wh = warehouse_for(spark, data_dir)
    spec = wh.spec(table)
    key = spec.primary_key
    members = read_source(spark, data_dir, "export_members")
    exports = members.select("archive", "export_date").distinct()
    w_exp = Window.orderBy("export_date")
    exports = exports.withColumn("exp_no", F.row_number().over(w_exp))
    firsts = firsts_per_export(wh, table).select(*spec.field_names, "archive").join(exports, "archive")
    firsts = firsts.withColumn("_h", _row_hash(spec))
    w = Window.partitionBy(key).orderBy("exp_no")
    starts = (
        firsts.withColumn("_prev_h", F.lag("_h").over(w))
        .withColumn("_prev_no", F.lag("exp_no").over(w))
        .withColumn(
            "_start",
            (
                F.col("_prev_h").isNull()
                | (F.col("_prev_h") != F.col("_h"))
                | (F.col("_prev_no") != F.col("exp_no") - 1)
            ).cast("int"),
        )
        .withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    runs = starts.groupBy(key, "_run").agg(
        F.min_by(F.struct("export_date", "DatumLetzteAktualisierung", "Bruttoleistung"), F.col("exp_no")).alias("v"),
        F.max("exp_no").alias("_last_no"),
    )
    after = exports.select(F.col("exp_no").alias("_to_no"), F.col("export_date").alias("valid_to"))
    return runs.join(after, F.col("_to_no") == F.col("_last_no") + 1, "left").select(
        key,
        F.col("v.export_date").alias("valid_from"),
        "valid_to",
        F.col("v.DatumLetzteAktualisierung").alias("DatumLetzteAktualisierung"),
        F.col("v.Bruttoleistung").alias("Bruttoleistung"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys occurring more than once within one export (good rows of keyed tables):
    occurrences, distinct versions (rows that differ in a typed value) and the member of the
    first occurrence in load order, with map-side partial aggregation per (export, key)."""
    wh = warehouse_for(spark, data_dir)

    def repeated(spec):
        rows = good(wh, spec.element).withColumn("_h", _row_hash(spec)).groupBy("archive", F.col(spec.primary_key).cast("string").alias("key"))
        counts = rows.agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("_h").alias("distinct_versions"),
            F.min_by("member", F.struct("member_ord", "row")).alias("first_member"),
        )
        return counts.where(F.col("occurrences") > 1).select("archive", F.lit(spec.element).alias("table"), "key", "occurrences", "distinct_versions", "first_member")

    return reduce(DataFrame.unionByName, [repeated(s) for s in wh.registry.keyed()])


def current_grid_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unit's grid operator after its latest recorded operator change."""
    wh = warehouse_for(spark, data_dir)
    table = "EinheitenAenderungNetzbetreiberzuordnung"
    spec = wh.spec(table)
    rows = good(wh, table).select(*spec.field_names).distinct().where(F.col("EinheitMastrNummer").isNotNull())
    changes = rows.groupBy("EinheitMastrNummer").agg(F.count(F.lit(1)).alias("changes"))
    dated = rows.where(F.col("Netzbetreiberzuordnungsaenderungsdatum").isNotNull())
    latest = dated.groupBy("EinheitMastrNummer").agg(
        F.max_by(
            F.struct("NetzbetreiberMastrNummerNeu", "Netzbetreiberzuordnungsaenderungsdatum"),
            F.struct("Netzbetreiberzuordnungsaenderungsdatum", "NetzbetreiberMastrNummerNeu"),
        ).alias("b")
    )
    return latest.join(changes, "EinheitMastrNummer").select(
        "EinheitMastrNummer",
        F.col("b.NetzbetreiberMastrNummerNeu").alias("operator"),
        F.col("b.Netzbetreiberzuordnungsaenderungsdatum").alias("changed_at"),
        "changes",
    )


def merge_latest(wh: Warehouse, table: str, incoming: DataFrame, updated: str = "DatumLetzteAktualisierung") -> Warehouse:
    """Merge typed rows into a stored table: keys not stored yet are added, and a stored row gives
    way to one with a later update time (NULL loses; ties go to the later row in load order).
    The merged table is published in place of the stored one; merging the same rows again
    changes nothing."""
    spec, run = wh.spec(table), uuid.uuid4().hex[:12]
    stored = wh.stored(table)
    order = [F.col(updated).desc_nulls_last(), *(F.desc(c) for c in ("_export_date", "_archive_ord", "_archive", "_member_ord", "_row"))]
    merged = last_per_key(stored.unionByName(as_stored(incoming.where(~F.col("_bad")), spec)), spec.primary_key, order)
    merged.write.parquet(wh.run_path(run, f"tables/{table}"))
    return publish(wh, run, "merge", [table], replaces=True)


def upsert_latest_export(spark: SparkSession, data_dir: str, table: str = "EinheitWind") -> DataFrame:
    """Merge one export after the other into a stored table, so that each key ends with its most
    recently updated row, and return where each came from."""
    shared = warehouse_for(spark, data_dir)
    rows = shared.typed(table)
    wh = Warehouse(spark, new_run_dir(spark, "merge"), shared.registry.subset([table]))
    for archive in archives_by_date(read_source(spark, data_dir, "export_members")):
        wh = merge_latest(wh, table, rows.where(F.col("archive") == archive))
    return wh.stored(table).select(
        shared.spec(table).primary_key, "DatumLetzteAktualisierung", "Bruttoleistung", "EinheitBetriebsstatus",
        F.col("_export_date").alias("source_export"),
    )
