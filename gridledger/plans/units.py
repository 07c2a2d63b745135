"""Jobs over the stored units of all kinds: where they are, what they belong to and how they
are connected.

Every job takes ``(spark, data_dir)`` and reads the stored tables; the function below it does
the same for any warehouse.  Register numbers compare exactly.  Whatever many units share (a
location, an operator, a municipality) is aggregated before it is joined, so that no key
brings all its units together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_run_dir, read_source
from .analytics import LAT_MAX, LAT_MIN, LON_MAX, LON_MIN
from .warehouse import Warehouse, warehouse_for

UNIT_KEY = "EinheitMastrNummer"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def capacity_by_grid_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and net capacity per grid operator and voltage level."""
    return grid_operator_capacity(warehouse_for(spark, data_dir), read_source(spark, data_dir, "grid_operators"))


def grid_operator_capacity(wh: Warehouse, grid_operators: DataFrame) -> DataFrame:
    """A unit counts once for each distinct operator and level among the connection points of
    its location; one without a point counts where both are NULL."""
    units = wh.units("LokationMaStRNummer", "Nettonennleistung").groupBy("LokationMaStRNummer").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("Nettonennleistung").cast("double")).alias("kw")
    )
    grids = grid_operators.select(F.col("grid_number").alias("NetzMaStRNummer"), F.col("operator_number").alias("operator"))
    points = wh.table("Netzanschlusspunkt").where(F.col("LokationMaStRNummer").isNotNull()).join(grids, "NetzMaStRNummer", "left")
    pairs = points.select("LokationMaStRNummer", "operator", F.col("Spannungsebene").cast("smallint").alias("Spannungsebene")).distinct()
    return units.join(pairs, "LokationMaStRNummer", "left").groupBy("operator", "Spannungsebene").agg(
        F.sum("n").alias("units"), F.sum("kw").alias("net_kw")
    )


def storage_capacity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery units per state and commissioning year, with their power and usable capacity."""
    return battery_capacity(warehouse_for(spark, data_dir))


def battery_capacity(wh: Warehouse) -> DataFrame:
    """Units may share a storage plant; its capacity counts once, with the unit commissioned first."""
    date = F.col("Inbetriebnahmedatum")
    units = wh.table("EinheitStromSpeicher").where(F.col("Batterietechnologie").isNotNull())
    place = F.struct("Bundesland", F.year(date).alias("year"))
    first = units.where(F.col("SpeMastrNummer").isNotNull()).groupBy(F.col("SpeMastrNummer").alias("MaStRNummer")).agg(
        F.min_by(place, F.struct(date.isNull(), date, UNIT_KEY)).alias("place")
    )
    plants = wh.table("AnlageStromSpeicher").join(first, "MaStRNummer").select(
        "place", F.lit(0).alias("n"), F.lit(None).cast("double").alias("kw"), F.col("NutzbareSpeicherkapazitaet").cast("double").alias("kwh")
    )
    own = units.select(place.alias("place"), F.lit(1).alias("n"), F.col("Nettonennleistung").cast("double").alias("kw"), F.lit(None).cast("double").alias("kwh"))
    return own.unionByName(plants).groupBy("place.Bundesland", "place.year").agg(
        F.sum("n").alias("units"), F.sum("kw").alias("net_kw"), F.sum("kwh").alias("usable_kwh")
    )


def registration_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from commissioning to registration per energy carrier and commissioning year."""
    return lag_distribution(warehouse_for(spark, data_dir))


def lag_distribution(wh: Warehouse) -> DataFrame:
    """Percentiles are exact: the smallest lag that so many percent of the units don't exceed."""
    lag = F.datediff("Registrierungsdatum", "Inbetriebnahmedatum")
    units = wh.units("Energietraeger", "Inbetriebnahmedatum", "Registrierungsdatum").withColumn("lag", lag).where("lag is not null")
    shares = {"p25_days": 0.25, "median_days": 0.5, "p75_days": 0.75, "p90_days": 0.9}
    return units.groupBy("Energietraeger", F.year("Inbetriebnahmedatum").alias("year")).agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("lag") < 0).alias("early"),
        F.min("lag").alias("min_days"),
        *(F.expr(f"cast(percentile_disc({p}) within group (order by lag) as int) as {name}") for name, p in shares.items()),
        F.max("lag").alias("max_days"),
        F.avg("lag").alias("mean_days"),
    )


def connection_headroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """What may be fed in at each location, against what its running units can deliver."""
    return location_headroom(warehouse_for(spark, data_dir))


def location_headroom(wh: Warehouse) -> DataFrame:
    """Both sides are added up per location before they meet, so neither multiplies the other."""
    place, limit = F.col("LokationMaStRNummer"), F.col("MaximaleEinspeiseleistung").cast("double")
    points = wh.table("Netzanschlusspunkt").where(place.isNotNull() & ~F.coalesce("NochInPlanung", F.lit(False)))
    allowed = points.groupBy(place).agg(
        F.count(F.lit(1)).alias("points"), F.when(F.count_if(limit.isNull()) == 0, F.sum(limit)).alias("allowed_kw")
    )
    running = F.col("Inbetriebnahmedatum").isNotNull() & F.col("DatumEndgueltigeStilllegung").isNull()
    units = wh.units("LokationMaStRNummer", "Inbetriebnahmedatum", "DatumEndgueltigeStilllegung", "Nettonennleistung").where(running & place.isNotNull())
    installed = units.groupBy(place).agg(F.count(F.lit(1)).alias("units"), F.sum(F.col("Nettonennleistung").cast("double")).alias("installed_kw"))
    return allowed.join(installed, "LokationMaStRNummer", "left").na.fill(0, ["units", "installed_kw"]).select(
        "LokationMaStRNummer", "points", "allowed_kw", "units", "installed_kw", (F.col("allowed_kw") - F.col("installed_kw")).alias("headroom_kw")
    )


#: Columns in which a unit names its plants, permit and location.
PARTNER_COLUMNS = ("EegMaStRNummer", "KwkMaStRNummer", "SpeMastrNummer", "SpeicherMaStRNummer", "GenMastrNummer", "LokationMaStRNummer")
#: Column in which those list their units, separated by commas.
UNIT_LIST = "VerknuepfteEinheitenMaStRNummern"


def unit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links between units and their plants, permits and locations, with the sides that state them."""
    return stated_links(warehouse_for(spark, data_dir))


def stated_links(wh: Warehouse) -> DataFrame:
    def links(table, unit, partner, by_unit):
        trimmed = [F.regexp_replace(c.cast("string"), r"^\s+|\s+$", "").alias(n) for c, n in ((unit, "unit"), (partner, "partner"))]
        return table.select(*trimmed).where("unit <> '' and partner <> ''").withColumn("by_unit", F.lit(by_unit))

    found = []
    for s in wh.registry:
        if s.primary_key == UNIT_KEY and "Bundesland" in s.field_names:
            named = F.array(*(F.col(c).cast("string") for c in PARTNER_COLUMNS if c in s.field_names))
            found.append(links(wh.table(s.element).select(UNIT_KEY, F.explode(named).alias("partner")), F.col(UNIT_KEY), F.col("partner"), True))
        elif UNIT_LIST in s.field_names and (s.element in ("Lokation", "EinheitGenehmigung") or s.element.startswith("Anlage")):
            listed = wh.table(s.element).select(s.primary_key, F.explode(F.split(UNIT_LIST, ",")).alias("unit"))
            found.append(links(listed, F.col("unit"), F.col(s.primary_key), False))
    return _union(found).groupBy("unit", "partner").agg(F.bool_or("by_unit").alias("by_unit"), F.bool_or(~F.col("by_unit")).alias("by_partner"))


def unit_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A position for every unit, and what it rests on."""
    return located_units(warehouse_for(spark, data_dir))


def located_units(wh: Warehouse) -> DataFrame:
    """Units without plausible coordinates get the mean of the located ones in the smallest area
    that has any: location, municipality, district or state."""
    units = wh.units(UNIT_KEY, "Laengengrad", "Breitengrad", "LokationMaStRNummer", "Gemeindeschluessel", "Bundesland").select(
        "table", UNIT_KEY, F.col("Laengengrad").cast("double").alias("lon"), F.col("Breitengrad").cast("double").alias("lat"),
        F.col("LokationMaStRNummer").alias("location"), F.col("Gemeindeschluessel").alias("municipality"),
        F.left("Gemeindeschluessel", F.lit(5)).alias("district"), F.col("Bundesland").alias("state"),
    )
    own = F.coalesce(F.col("lon").between(LON_MIN, LON_MAX) & F.col("lat").between(LAT_MIN, LAT_MAX), F.lit(False))
    units = units.withColumn("own", own)
    out, areas = units, ("location", "municipality", "district", "state")
    for area in areas:
        means = units.where(F.col("own") & F.col(area).isNotNull()).groupBy(area).agg(F.struct(F.avg("lon").alias("lon"), F.avg("lat").alias("lat")).alias(f"{area}_mean"))
        out = out.join(means, area, "left")
    means = [F.when(F.col(f"{a}_mean").isNotNull(), F.struct(f"{a}_mean.lon", f"{a}_mean.lat", F.lit(a).alias("basis"))) for a in areas]
    nowhere = F.struct(F.lit(None).cast("double").alias("lon"), F.lit(None).cast("double").alias("lat"), F.lit("none").alias("basis"))
    position = F.coalesce(F.when(F.col("own"), F.struct("lon", "lat", F.lit("own").alias("basis"))), *means, nowhere)
    return out.withColumn("p", position).select("table", UNIT_KEY, F.col("p.lon").alias("longitude"), F.col("p.lat").alias("latitude"), "p.basis")


def unit_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide table of all units, written out for later queries."""
    path = new_run_dir(spark, "directory")
    directory = resolved_units(warehouse_for(spark, data_dir))
    directory.write.parquet(path)
    return spark.read.schema(directory.schema).parquet(path)


def resolved_units(wh: Warehouse) -> DataFrame:
    """All units with their codes, operator and municipality resolved; each lookup has one row
    per key, so none drops or repeats a unit."""
    tables = [s.element for s in wh.registry if s.primary_key == UNIT_KEY and s.element != "GeloeschteUndDeaktivierteEinheit"]
    as_text = ["Postleitzahl", "Ort", "Hausnummer"]
    typed = {"Laengengrad": "float", "Breitengrad": "float", "Inbetriebnahmedatum": "date", "Nettonennleistung": "float"}
    codes = {"carrier": "Energietraeger", "status": "EinheitBetriebsstatus", "state": "Bundesland"}
    keys = {"AnlagenbetreiberMastrNummer": "string", "Gemeindeschluessel": "string"} | {c: "int" for c in codes.values()}

    def conformed(table):
        names = wh.spec(table).field_names
        columns = {UNIT_KEY: "string"} | keys | {c: "string" for c in as_text} | typed
        return wh.table(table).select(F.lit(table).alias("table"), *((F.col(c) if c in names else F.lit(None)).cast(t).alias(c) for c, t in columns.items()))

    units = _union([conformed(t) for t in tables])
    for name, code in codes.items():
        labels = wh.table("Katalogwert").select(F.col("Id").cast("int").alias(code), F.col("Wert").alias(name))
        units = units.join(labels, code, "left")
    operators = wh.table("Marktakteur").select(F.col("MastrNummer").alias("AnlagenbetreiberMastrNummer"), F.col("Firmenname").alias("operator"))
    places = wh.census().select(F.col("AGS").alias("Gemeindeschluessel"), F.col("Gemeinde").alias("municipality"), F.col("AnzahlPersonen").cast("bigint").alias("population"))
    units = units.join(operators, "AnlagenbetreiberMastrNummer", "left").join(places, "Gemeindeschluessel", "left")
    return units.select("table", UNIT_KEY, *codes, "operator", "municipality", "population", *as_text, *typed)


EARTH_RADIUS_M = 6371000
#: Edge of the smallest grid cells, as a share of the earth's radius (about 640 m), and the growth of each next grid.
CELL, GROWTH = 1e-4, 4


def wind_turbine_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from each wind turbine to the nearest other one."""
    return turbine_spacing(warehouse_for(spark, data_dir))


def _shifted(cell: F.Column) -> F.Column:
    return F.array(cell - 1, cell, cell + 1)


def turbine_spacing(wh: Warehouse) -> DataFrame:
    """Positions are points on a sphere in a grid of cubes, so that poles and the 180th meridian
    need no care.  A neighbour within one cell's width is certainly found among the 27 cells
    around a turbine; who finds none that near looks again in a coarser grid."""
    spark, folder = wh.spark, new_run_dir(wh.spark, "spacing")
    lon, lat = F.radians(F.col("Laengengrad").cast("double")), F.radians(F.col("Breitengrad").cast("double"))
    valid = F.col("Laengengrad").between(-180, 180) & F.col("Breitengrad").between(-90, 90)
    turbines = wh.table("EinheitWind").where(valid).select(UNIT_KEY, "Rotordurchmesser", lon.alias("lon"), lat.alias("lat"))
    # Turbines on one spot are neighbours at once; the spots themselves are searched once each.
    spots = turbines.groupBy("lon", "lat").agg(F.min(UNIT_KEY).alias("first"), F.max(UNIT_KEY).alias("last"))
    axes = {"x": F.cos("lat") * F.cos("lon"), "y": F.cos("lat") * F.sin("lon"), "z": F.sin("lat")}
    spots.withColumns(axes).write.parquet(f"{folder}/spots")
    spots = spark.read.parquet(f"{folder}/spots")
    open_spots, width, found = spots.where("first = last"), CELL, []
    while open_spots.limit(1).count():
        cell = [F.floor(F.col(a) / width) for a in "xyz"]
        theirs = spots.select(*(c.alias(a) for a, c in zip("ijk", cell)), F.struct("lon", "lat", F.col("first").alias("number")).alias("other"))
        near = open_spots
        for a, c in zip("ijk", cell):
            near = near.withColumn(a, F.explode(_shifted(c)))
        sine = F.expr("pow(sin((other.lat - lat) / 2), 2) + cos(lat) * cos(other.lat) * pow(sin((other.lon - lon) / 2), 2)")
        pairs = near.join(theirs, ["i", "j", "k"]).where("other.number <> first").withColumn("far", F.asin(F.sqrt(F.least(sine, F.lit(1.0)))) * 2)
        best = pairs.groupBy("lon", "lat").agg(F.min(F.struct("far", "other.number")).alias("best"))
        everywhere = width > 2  # all of the sphere lies in the cells around
        path = f"{folder}/found-{len(found)}"
        best.where(F.lit(everywhere) | (F.col("best.far") <= width)).write.parquet(path)
        found.append(path)
        if everywhere:
            break
        open_spots, width = open_spots.join(spark.read.parquet(path), ["lon", "lat"], "left_anti"), width * GROWTH
    nearest = spots.where("first <> last").select("lon", "lat", "first", "last", F.lit(0.0).alias("far"))
    if found:
        alone = spark.read.parquet(*found).select("lon", "lat", F.col("best.number").alias("first"), F.col("best.number").alias("last"), F.col("best.far").alias("far"))
        nearest = nearest.unionByName(alone)
    metres = F.col("far") * EARTH_RADIUS_M
    return turbines.join(nearest, ["lon", "lat"]).select(
        UNIT_KEY, F.when(F.col("first") == F.col(UNIT_KEY), F.col("last")).otherwise(F.col("first")).alias("nearest"), metres.alias("distance_m"),
        F.when(F.col("Rotordurchmesser") > 0, metres / F.col("Rotordurchmesser").cast("double")).alias("rotor_diameters"),
    )
