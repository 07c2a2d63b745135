"""One set of register tables per federal state, for users who need only their own region.

A set holds the units of the state and what they refer to.  The numbers that units name are
reduced to one row per state and number before any join, so an operator that most units name
weighs no more than another, and no stored row is repeated within a set.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import new_run_dir
from ..spec import TableSpec
from .warehouse import DEFAULT_THREADS, Warehouse, warehouse_for

UNIT_KEY, STATE = "EinheitMastrNummer", "_state"
#: Tables of codes, which every set holds in full.
CODE_TABLES = ("Katalogkategorie", "Katalogwert", "Einheitentyp", "Bilanzierungsgebiet")
#: Columns by which rows belong to the numbers that units name, where that is not the key.
NAMED_BY = {"Netzanschlusspunkt": "LokationMaStRNummer", "Marktrolle": "MarktakteurMastrNummer", "Ertuechtigung": "EegMastrNummer"}
CHANGES = "EinheitenAenderungNetzbetreiberzuordnung"


def state_databases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the set of every federal state, and report the rows of each of its tables."""
    return split_by_state(warehouse_for(spark, data_dir), new_run_dir(spark, "states"))


def state_table(wh: Warehouse, path: str, state: int, element: str) -> DataFrame:
    """A table of one state's set, typed as in the warehouse."""
    return wh.spark.read.schema(wh.spec(element).schema()).parquet(f"{path}/{element}/{STATE}={state}")


def _holds_units(spec: TableSpec) -> bool:
    return spec.primary_key == UNIT_KEY and "Bundesland" in spec.field_names


def split_by_state(wh: Warehouse, path: str, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Write ``path/<table>/_state=<n>`` for every table and state that has units, also where no rows
    belong there.  Units without a state are in no set.  Returns ``Bundesland, table, rows``."""
    spark = wh.spark
    state = F.col("Bundesland").cast("smallint").alias(STATE)
    naming = []
    for spec in filter(_holds_units, wh.registry):
        numbers = [F.struct(F.lit(c == UNIT_KEY).alias("own"), F.col(c).cast("string").alias("number")) for c in spec.field_names if c.endswith(("MastrNummer", "MaStRNummer"))]
        naming.append(wh.table(spec.element).where("Bundesland is not null").select(state, F.inline(F.array(*numbers))))
    if not naming:
        return spark.createDataFrame([], "Bundesland smallint, table string, rows bigint")
    links = reduce(DataFrame.unionByName, naming).groupBy(STATE, "number").agg(F.max("own").alias("own"))
    links.write.parquet(f"{path}/links")
    links = spark.read.schema(links.schema).parquet(f"{path}/links")
    # Every unit's state is here, even if the unit names nothing.  There are as many rows as states.
    states = sorted(r[0] for r in links.select(STATE).distinct().collect())
    named = links.where("number is not null").select(STATE, "number")

    def belonging(rows: DataFrame, column: str, numbers: DataFrame) -> DataFrame:
        return rows.join(numbers, F.col(column).cast("string") == F.col("number")).drop("number")

    def rows_of(spec: TableSpec) -> DataFrame | None:
        rows = wh.table(spec.element)
        if _holds_units(spec):
            return rows.where("Bundesland is not null").select("*", state)
        if spec.element in CODE_TABLES:
            return rows.select("*", F.explode(F.array(*(F.lit(s).cast("smallint") for s in states))).alias(STATE))
        if spec.element == CHANGES:
            return belonging(rows, UNIT_KEY, links.where("own and number is not null").select(STATE, "number"))
        if spec.element == "Netz" and spec.primary_key:
            points = belonging(wh.table("Netzanschlusspunkt"), NAMED_BY["Netzanschlusspunkt"], named)
            return belonging(rows, spec.primary_key, points.select(STATE, F.col("NetzMaStRNummer").cast("string").alias("number")).distinct())
        column = NAMED_BY.get(spec.element, spec.primary_key)
        return belonging(rows, column, named) if column else None

    def write(spec: TableSpec) -> list[tuple]:
        target, schema, counts = f"{path}/{spec.element}", spec.schema(), {}
        rows = rows_of(spec) if states else None
        if rows is not None:
            rows.write.partitionBy(STATE).parquet(target)
            stored = spark.read.schema(schema.add(STATE, "short")).parquet(target)
            counts = {r[0]: r[1] for r in stored.groupBy(STATE).count().collect()}
        for s in states:
            if s not in counts:
                spark.createDataFrame([], spec.schema()).write.parquet(f"{target}/{STATE}={s}")
        return [(s, spec.element, counts.get(s, 0)) for s in states]

    with ThreadPoolExecutor(threads) as pool:
        report = [row for rows in pool.map(write, wh.registry) for row in rows]
    return spark.createDataFrame(report, "Bundesland smallint, table string, rows bigint")
