"""Table specs: the registry of register tables, their fields and XSD types.

A registry is plain configuration (tens of tables, about a thousand fields), so it
is held on the driver as frozen objects and shipped to executors inside closures
or as literal expressions.  Data never passes through it.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable

from pyspark.sql import DataFrame, functions as F, types as T

# XSD simple types the loader understands, mapped to the Spark type a column gets.
XSD_TO_SPARK: dict[str, T.DataType] = {
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "dateTime": T.TimestampNTZType(),
    "byte": T.ByteType(),
    "short": T.ShortType(),
    "int": T.IntegerType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "decimal": T.DoubleType(),
    "nonNegativeInteger": T.DecimalType(20, 0),
}

KNOWN_XSD_TYPES = tuple(XSD_TO_SPARK)

# Tables of generating units: the set most analytics aggregate over.
GENERATING_UNIT_TABLES = (
    "EinheitBiomasse",
    "EinheitGeothermieGrubengasDruckentspannung",
    "EinheitKernkraft",
    "EinheitSolar",
    "EinheitStromSpeicher",
    "EinheitVerbrennung",
    "EinheitWasser",
    "EinheitWind",
)


def spark_type_name(xsd: str) -> str:
    """SQL name of the Spark type for an XSD type, e.g. ``tinyint`` for ``byte``."""
    return XSD_TO_SPARK[xsd].simpleString()


@dataclass(frozen=True)
class FieldSpec:
    name: str
    xsd: str = "string"

    @property
    def spark_type(self) -> T.DataType:
        return XSD_TO_SPARK[self.xsd]


@dataclass(frozen=True)
class TableSpec:
    """One register table: XML root, row element (the table name), ordered fields."""

    root: str
    element: str
    fields: tuple[FieldSpec, ...]
    primary_key: str | None = None
    order: int = 0

    @property
    def name(self) -> str:
        return self.element

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"{self.element} has no field {name}")

    def schema(self) -> T.StructType:
        meta = lambda f: {"xsd": f.xsd, "primary_key": f.name == self.primary_key}
        return T.StructType(
            [T.StructField(f.name, f.spark_type, True, meta(f)) for f in self.fields]
        )


@dataclass(frozen=True)
class Registry:
    """Ordered table specs; the order is the load order and the routing tie-break."""

    tables: tuple[TableSpec, ...] = field(default_factory=tuple)

    def __iter__(self):
        return iter(self.tables)

    def __len__(self):
        return len(self.tables)

    def get(self, element: str) -> TableSpec:
        for t in self.tables:
            if t.element == element:
                return t
        raise KeyError(f"no table {element} in registry")

    def by_root(self, root: str) -> TableSpec:
        for t in self.tables:
            if t.root == root:
                return t
        raise KeyError(f"no table with root {root} in registry")

    @property
    def elements(self) -> list[str]:
        return [t.element for t in self.tables]

    def keyed(self) -> list[TableSpec]:
        return [t for t in self.tables if t.primary_key]

    def subset(self, elements: Iterable[str]) -> "Registry":
        wanted = set(elements)
        return Registry(tuple(t for t in self.tables if t.element in wanted))

    def as_plain(self) -> dict[str, tuple[str, dict[str, str], str | None]]:
        """Compact picklable form for executor closures: element -> (root, {field: xsd}, key)."""
        return {
            t.element: (t.root, {f.name: f.xsd for f in t.fields}, t.primary_key)
            for t in self.tables
        }

    @staticmethod
    def from_rows(rows: Iterable) -> "Registry":
        """Build from rows shaped like the registry table (registry_ord, root, element,
        primary_key, field_ord, field, xsd_type).  Unknown types are rejected."""
        by_table: dict[int, dict] = {}
        for r in rows:
            d = r.asDict() if hasattr(r, "asDict") else dict(r)
            t = by_table.setdefault(
                d["registry_ord"],
                {"root": d["root"], "element": d["element"], "key": d["primary_key"], "fields": {}},
            )
            if d["xsd_type"] not in XSD_TO_SPARK:
                raise ValueError(f"unknown XSD type {d['xsd_type']!r} for {d['element']}.{d['field']}")
            t["fields"][d["field_ord"]] = FieldSpec(d["field"], d["xsd_type"])
        tables = []
        for ord_, t in sorted(by_table.items()):
            fields = tuple(f for _, f in sorted(t["fields"].items()))
            tables.append(TableSpec(t["root"], t["element"], fields, t["key"], ord_))
        return Registry(tuple(tables))

    @staticmethod
    def from_frame(spec_fields: DataFrame) -> "Registry":
        """Collect a registry table (bounded configuration, one row per field)."""
        rows = (
            spec_fields.select(
                "registry_ord", "root", "element", "primary_key", "field_ord", "field", "xsd_type"
            )
            .dropDuplicates(["registry_ord", "field_ord"])
            .collect()
        )
        return Registry.from_rows(rows)

    def to_frame(self, spark) -> DataFrame:
        """The registry as a table of fields, the shape ``from_frame`` reads."""
        rows = [
            (t.order, t.root, t.element, t.primary_key, i + 1, f.name, f.xsd)
            for t in self.tables
            for i, f in enumerate(t.fields)
        ]
        schema = (
            "registry_ord int, root string, element string, primary_key string, "
            "field_ord int, field string, xsd_type string"
        )
        return spark.createDataFrame(rows, schema)


def registry_tables_frame(spark, registry: Registry) -> DataFrame:
    """One row per table: table, root, table_ord, primary_key."""
    rows = [(t.element, t.root, t.order, t.primary_key) for t in registry]
    return spark.createDataFrame(rows, "table string, root string, table_ord int, primary_key string")


def typed_empty(spark, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema())


def lit_null(xsd: str):
    return F.lit(None).cast(XSD_TO_SPARK[xsd])
