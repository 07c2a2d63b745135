"""Analytics over the stored register tables.

Every job takes ``(spark, data_dir)``, loads (or reuses) the warehouse built from
the source tables in ``data_dir`` and returns a DataFrame.  Aggregations are
hash aggregates with map-side partial aggregation, so a hot operator or
municipality key (a tenth of all units in the export) is combined before the
shuffle.  Lookups against the code table, the census and the operator table are
ordinary equi-joins that adaptive execution turns into broadcast joins when the
runtime size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .warehouse import Warehouse, warehouse_for


def _dbl(c):
    return F.col(c).cast("double")


def capacity_by_state_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, gross and net capacity per (federal state, energy carrier)."""
    wh = warehouse_for(spark, data_dir)
    return units_capacity_by_state_carrier(wh)


def units_capacity_by_state_carrier(wh: Warehouse) -> DataFrame:
    u = wh.units("Bundesland", "Energietraeger", "Bruttoleistung", "Nettonennleistung")
    return u.groupBy("Bundesland", "Energietraeger").agg(
        F.count(F.lit(1)).alias("units"),
        F.sum(_dbl("Bruttoleistung")).alias("gross_kw"),
        F.sum(_dbl("Nettonennleistung")).alias("net_kw"),
    )


def capacity_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net capacity per inhabitant for each census municipality with units."""
    wh = warehouse_for(spark, data_dir)
    per_key = (
        wh.units("Gemeindeschluessel", "Nettonennleistung")
        .where(F.col("Gemeindeschluessel").isNotNull())
        .groupBy(F.col("Gemeindeschluessel").alias("AGS"))
        .agg(F.count(F.lit(1)).alias("units"), F.sum(_dbl("Nettonennleistung")).alias("net_kw"))
    )
    return wh.census().join(per_key, "AGS").select(
        "AGS",
        "Gemeinde",
        "AnzahlPersonen",
        "units",
        "net_kw",
        F.when(F.col("AnzahlPersonen") != 0, F.col("net_kw") / F.col("AnzahlPersonen")).alias("kw_per_person"),
    )


def unmatched_municipality_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit municipality keys with no census municipality, with their unit counts."""
    wh = warehouse_for(spark, data_dir)
    per_key = (
        wh.units("Gemeindeschluessel")
        .where(F.col("Gemeindeschluessel").isNotNull())
        .groupBy("Gemeindeschluessel")
        .agg(F.count(F.lit(1)).alias("units"))
    )
    census_keys = wh.census().select(F.col("AGS").alias("Gemeindeschluessel"))
    return per_key.join(census_keys, "Gemeindeschluessel", "left_anti")


def monthly_commissioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and net capacity commissioned per month and energy carrier."""
    return _monthly(warehouse_for(spark, data_dir))


def _monthly(wh: Warehouse) -> DataFrame:
    u = wh.units("Inbetriebnahmedatum", "Energietraeger", "Nettonennleistung").where(
        F.col("Inbetriebnahmedatum").isNotNull()
    )
    return u.groupBy(F.trunc("Inbetriebnahmedatum", "month").alias("month"), "Energietraeger").agg(
        F.count(F.lit(1)).alias("units"), F.sum(_dbl("Nettonennleistung")).alias("net_kw")
    )


def cumulative_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of commissioned units and net capacity per carrier over months.

    The window is partitioned by carrier over the monthly aggregate (one row per
    carrier and month), so no task sees more than one carrier's months."""
    m = _monthly(warehouse_for(spark, data_dir))
    w = Window.partitionBy("Energietraeger").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "Energietraeger",
        "month",
        F.sum("units").over(w).alias("cum_units"),
        F.sum("net_kw").over(w).alias("cum_net_kw"),
    )


def operator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant operator: units, net capacity, distinct carriers and company name."""
    wh = warehouse_for(spark, data_dir)
    per_op = (
        wh.units("AnlagenbetreiberMastrNummer", "Nettonennleistung", "Energietraeger")
        .where(F.col("AnlagenbetreiberMastrNummer").isNotNull())
        .groupBy("AnlagenbetreiberMastrNummer")
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum(_dbl("Nettonennleistung")).alias("net_kw"),
            F.count_distinct("Energietraeger").alias("carriers"),
        )
    )
    names = wh.table("Marktakteur").select(
        F.col("MastrNummer").alias("AnlagenbetreiberMastrNummer"), "Firmenname"
    )
    return per_op.join(names, "AnlagenbetreiberMastrNummer", "left").select(
        "AnlagenbetreiberMastrNummer", "Firmenname", "units", "net_kw", "carriers"
    )


def top_operators_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` operators with the most net capacity per federal state (a top-k report).

    The rank window runs over per-(state, operator) sums, and ``rank <= k`` lets
    Spark keep only k rows per state in each task before the shuffle."""
    wh = warehouse_for(spark, data_dir)
    sums = (
        wh.units("Bundesland", "AnlagenbetreiberMastrNummer", "Nettonennleistung")
        .where(F.col("Bundesland").isNotNull() & F.col("AnlagenbetreiberMastrNummer").isNotNull())
        .groupBy("Bundesland", "AnlagenbetreiberMastrNummer")
        .agg(F.sum(_dbl("Nettonennleistung")).alias("net_kw"))
        .where(F.col("net_kw").isNotNull())
    )
    w = Window.partitionBy("Bundesland").orderBy(F.col("net_kw").desc(), F.col("AnlagenbetreiberMastrNummer"))
    return (
        sums.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("Bundesland", "rank", "AnlagenbetreiberMastrNummer", "net_kw")
    )


def decode_status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit counts per operating status, labelled from the code table."""
    wh = warehouse_for(spark, data_dir)
    counts = wh.units("EinheitBetriebsstatus").groupBy(F.col("EinheitBetriebsstatus").alias("code")).agg(
        F.count(F.lit(1)).alias("units")
    )
    labels = wh.table("Katalogwert").select(F.col("Id").alias("_id"), F.col("Wert").alias("label"))
    return counts.join(labels, F.col("code").cast("int") == F.col("_id"), "left").select(
        F.col("code").cast("tinyint").alias("code"), "label", "units"
    )


def wind_park_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turbines, gross capacity, mean hub height and operators per named wind park."""
    wh = warehouse_for(spark, data_dir)
    return (
        wh.table("EinheitWind")
        .where(F.col("NameWindpark").isNotNull())
        .groupBy("NameWindpark")
        .agg(
            F.count(F.lit(1)).alias("turbines"),
            F.sum(_dbl("Bruttoleistung")).alias("gross_kw"),
            F.avg(_dbl("Nabenhoehe")).alias("mean_hub_m"),
            F.count_distinct("AnlagenbetreiberMastrNummer").alias("operators"),
        )
    )


def decommissioning_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units finally decommissioned per year and carrier, with the lost net capacity."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("DatumEndgueltigeStilllegung", "Energietraeger", "Nettonennleistung").where(
        F.col("DatumEndgueltigeStilllegung").isNotNull()
    )
    return u.groupBy(F.year("DatumEndgueltigeStilllegung").alias("year"), "Energietraeger").agg(
        F.count(F.lit(1)).alias("units"), F.sum(_dbl("Nettonennleistung")).alias("net_kw")
    )


# Bounding box of the national territory in degrees (longitude, latitude).
LON_MIN, LON_MAX = 5.8, 15.1
LAT_MIN, LAT_MAX = 47.2, 55.1


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with missing coordinates or coordinates outside the national bounding box."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("EinheitMastrNummer", "Laengengrad", "Breitengrad")
    lon, lat = _dbl("Laengengrad"), _dbl("Breitengrad")
    missing = F.col("Laengengrad").isNull() | F.col("Breitengrad").isNull()
    outside = ~lon.between(LON_MIN, LON_MAX) | ~lat.between(LAT_MIN, LAT_MAX)
    return u.where(missing | outside).select(
        "table",
        "EinheitMastrNummer",
        "Laengengrad",
        "Breitengrad",
        F.when(missing, "missing").otherwise("outside").alias("reason"),
    )


def grid_cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and net capacity per 0.1-degree grid cell."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("Laengengrad", "Breitengrad", "Nettonennleistung").where(
        F.col("Laengengrad").isNotNull() & F.col("Breitengrad").isNotNull()
    )
    return u.groupBy(
        (F.floor(_dbl("Laengengrad") * 10) / 10).alias("cell_lon"),
        (F.floor(_dbl("Breitengrad") * 10) / 10).alias("cell_lat"),
    ).agg(F.count(F.lit(1)).alias("units"), F.sum(_dbl("Nettonennleistung")).alias("net_kw"))


def solar_storage_colocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations hosting both solar units and battery storage units."""
    wh = warehouse_for(spark, data_dir)

    def per_location(table: str, prefix: str) -> DataFrame:
        return (
            wh.table(table)
            .where(F.col("LokationMaStRNummer").isNotNull())
            .groupBy("LokationMaStRNummer")
            .agg(
                F.count(F.lit(1)).alias(f"{prefix}_units"),
                F.sum(_dbl("Nettonennleistung")).alias(f"{prefix}_kw"),
            )
        )

    return per_location("EinheitSolar", "solar").join(per_location("EinheitStromSpeicher", "storage"), "LokationMaStRNummer").select(
        "LokationMaStRNummer", "solar_units", "storage_units", "solar_kw", "storage_kw"
    )


def eeg_capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solar units whose linked subsidy plant records a different installed capacity."""
    wh = warehouse_for(spark, data_dir)
    # Most units carry no subsidy number; dropping NULL keys before the join keeps
    # them from shuffling into a single partition.
    linked = F.col("EegMaStRNummer").isNotNull()
    units = wh.table("EinheitSolar").where(linked).select("EinheitMastrNummer", "EegMaStRNummer", "Bruttoleistung")
    plants = wh.table("AnlageEegSolar").where(linked).select("EegMaStRNummer", "InstallierteLeistung")
    b, i = _dbl("Bruttoleistung"), _dbl("InstallierteLeistung")
    differs = (F.abs(b - i) > 0.001 * F.greatest(b, i, F.lit(1.0))) | (b.isNull() != i.isNull())
    return units.join(plants, "EegMaStRNummer").where(differs).select(
        "EinheitMastrNummer", "EegMaStRNummer", "Bruttoleistung", "InstallierteLeistung"
    )


def field_fill_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of non-NULL values per column of every stored register table.

    One aggregation pass per table computes all its column counts at once."""
    wh = warehouse_for(spark, data_dir)
    frames = []
    for spec in wh.registry:
        df = wh.table(spec.element)
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(spec.fields)],
        )
        pairs = ", ".join(f"'{f.name}', c{i}" for i, f in enumerate(spec.fields))
        frames.append(
            agg.select(
                F.lit(spec.element).alias("table"),
                "rows",
                F.expr(f"stack({len(spec.fields)}, {pairs}) as (column, filled)"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(
        "table",
        "column",
        "rows",
        F.col("filled").cast("bigint").alias("filled"),
        F.when(F.col("rows") > 0, F.col("filled") / F.col("rows")).alias("fill_rate"),
    )


def approx_distinct_operators_by_state(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct operators per federal state."""
    wh = warehouse_for(spark, data_dir)
    return (
        wh.units("Bundesland", "AnlagenbetreiberMastrNummer")
        .where(F.col("Bundesland").isNotNull())
        .groupBy("Bundesland")
        .agg(F.approx_count_distinct("AnlagenbetreiberMastrNummer", rsd).alias("operators"))
    )


def approx_capacity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 99th percentile of net capacity per carrier
    (Greenwald-Khanna sketches merged across tasks; rank error at most 1/accuracy)."""
    wh = warehouse_for(spark, data_dir)
    u = wh.units("Energietraeger", "Nettonennleistung").where(
        F.col("Energietraeger").isNotNull() & F.col("Nettonennleistung").isNotNull()
    )
    q = F.percentile_approx(_dbl("Nettonennleistung"), [0.25, 0.5, 0.75, 0.99], accuracy)
    return u.groupBy("Energietraeger").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "Energietraeger",
        "n",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p99"),
    )


def deleted_units_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units reported deleted or deactivated, with the unit table that still holds them."""
    wh = warehouse_for(spark, data_dir)
    deleted = wh.table("GeloeschteUndDeaktivierteEinheit").select("EinheitMastrNummer", "EinheitBetriebsstatus")
    # A key is stored at most once per table; the first table in name order wins if
    # the same key was stored by two tables.
    holders = (
        wh.units("EinheitMastrNummer")
        .groupBy("EinheitMastrNummer")
        .agg(F.min("table").alias("found_in"))
    )
    return deleted.join(holders, "EinheitMastrNummer", "left").select(
        "EinheitMastrNummer", "EinheitBetriebsstatus", "found_in"
    )


#: References of units: the column, and the start of the names of the tables whose keys it may hold.
UNIT_REFERENCES = (
    ("AnlagenbetreiberMastrNummer", "Marktakteur"),
    ("LokationMaStRNummer", "Lokation"),
    ("EegMaStRNummer", "AnlageEeg"),
)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references from unit tables to operators, locations and subsidy
    plants that have no stored parent (report only, never enforced)."""
    wh = warehouse_for(spark, data_dir)
    return orphans(wh, [s.element for s in wh.registry if s.element.startswith("Einheit") and s.primary_key], UNIT_REFERENCES)


def orphans(wh: Warehouse, tables: list[str], references: tuple[tuple[str, str], ...]) -> DataFrame:
    """References of ``tables`` without a parent.  Each table is read once for all its
    references, and all of them meet all parents in one join."""
    children = []
    for spec in map(wh.spec, tables):
        named = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c, _ in references if c in spec.field_names]
        if named:
            children.append(wh.table(spec.element).select(F.lit(spec.element).alias("table"), F.col(spec.primary_key).cast("string").alias("key"), F.inline(F.array(*named))))
    parents = [
        wh.table(s.element).select(F.lit(column).alias("column"), F.col(s.primary_key).cast("string").alias("value"))
        for column, start in references for s in wh.registry.keyed() if s.element.startswith(start)
    ]
    given = _union(children).where(F.col("value").isNotNull())
    return given.join(_union(parents), ["column", "value"], "left_anti").select("table", "key", "column", "value")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
