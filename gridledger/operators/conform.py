"""Turn scan rows of one table into typed rows in spec column order.

Every spec field becomes a column (NULL when absent), converted by the strict
casts; undeclared tags are ignored here and reported by validation.  A row is
bad when its member had the wrong root, the scan found a problem in it, a value
did not convert, or (for keyed tables) its key is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ..functions.casts import convert_sql, quoted, sql_str
from ..spec import TableSpec

PROVENANCE = ("archive_ord", "archive", "export_date", "member", "member_ord", "row")
ORDER = ("export_date", "archive_ord", "archive", "member_ord", "row")


def table_rows(scan: DataFrame, spec: TableSpec) -> DataFrame:
    """Scan rows (not member markers) of one table."""
    return scan.where((F.col("table") == spec.element) & F.col("row").isNotNull())


PROVENANCE_SCHEMA = "archive_ord bigint, archive string, export_date date, member string, member_ord bigint, row bigint"
PROBLEMS = "array<struct<kind:string,field:string,value:string>>"


def typed_schema(spec: TableSpec) -> T.StructType:
    """The columns of ``typed_rows``."""
    own = T.StructType.fromDDL(f"_key string, _problems {PROBLEMS}, _bad boolean")
    return T.StructType([*T.StructType.fromDDL(PROVENANCE_SCHEMA), *spec.schema(), *own])


def _problem(kind: str, name: str, value: str = "CAST(NULL AS STRING)") -> str:
    return f"named_struct('kind', '{kind}', 'field', {name}, 'value', {value})"


def typed_rows(rows: DataFrame, spec: TableSpec, boolean_mode: str = "xsd") -> DataFrame:
    """Typed spec columns plus provenance, ``_key`` (key text), ``_problems`` (all that is wrong
    with the row: what the scan found, values that do not convert, a NULL key) and ``_bad``.

    Texts are pulled from the field map once and each value is converted once; the
    failure checks then compare the already computed columns.  Projections are
    given as SQL text, so even a table of 70+ columns is planned with a handful of
    JVM calls."""
    key = f"fields[{sql_str(spec.primary_key)}]" if spec.primary_key else "CAST(NULL AS STRING)"
    own = "member_ok", "_found", "_checked", "_key"
    texts = rows.selectExpr(
        *PROVENANCE,
        "member_ok",
        f"transform(problems, p -> named_struct('kind', p.kind, 'field', p.field, 'value', CAST(NULL AS STRING))) AS _found",
        f"member_ok AND tag = {sql_str(spec.element)} AS _checked",
        f"{key} AS _key",
        *[f"fields[{sql_str(f.name)}] AS _t{i}" for i, f in enumerate(spec.fields)],
    )
    checks = [(f"_t{i}", quoted(f.name), sql_str(f.name)) for i, f in enumerate(spec.fields) if f.xsd != "string"]
    typed = texts.selectExpr(
        *PROVENANCE,
        *own,
        *[t for t, _, _ in checks],
        *[f"{convert_sql(f'_t{i}', f.xsd, boolean_mode)} AS {quoted(f.name)}" for i, f in enumerate(spec.fields)],
    )
    none = f"CAST(array() AS {PROBLEMS})"
    failed = [f"({t} IS NOT NULL AND {c} IS NULL)" for t, c, _ in checks]
    casts = ", ".join(f"CASE WHEN {fails} THEN {_problem('cast', name, t)} END" for fails, (t, _, name) in zip(failed, checks))
    parts = ["_found"]
    if checks:
        parts.append(f"CASE WHEN _checked AND ({' OR '.join(failed)}) THEN filter(array({casts}), x -> x IS NOT NULL) ELSE {none} END")
    if spec.primary_key:
        parts.append(f"CASE WHEN _key IS NULL THEN array({_problem('null_key', sql_str(spec.primary_key))}) ELSE {none} END")
    checked = typed.selectExpr(*PROVENANCE, *[quoted(f.name) for f in spec.fields], "_key", f"concat({', '.join(parts)}) AS _problems", "member_ok")
    return checked.withColumn("_bad", ~F.col("member_ok") | (F.size("_problems") > 0)).drop("member_ok")
