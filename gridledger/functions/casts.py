"""Strict text-to-type conversion as JVM column expressions.

Spark's own casts accept too much ('2020' as a date, '1.5f' as a float, ' 1' as an
int), so every conversion first checks the XSD lexical form with ``rlike`` and then
uses ``try_cast``.  A non-NULL text whose converted value is NULL is a cast error.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ..spec import XSD_TO_SPARK

DATE_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
INTEGER_FORM = r"^[+-]?[0-9]+\z"
UNSIGNED_FORM = r"^\+?[0-9]+\z"
FLOAT_FORM = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"

# Inclusive value ranges of the XSD integer types.
INTEGER_RANGES = {
    "byte": (-128, 127),
    "short": (-32768, 32767),
    "int": (-2147483648, 2147483647),
}
UNSIGNED_MAX = 18446744073709551615


def sql_str(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def boolean_sql(t: str, mode: str = "xsd") -> str:
    """'1'/'true' -> true, '0'/'false' -> false, anything else NULL.  ``mode="presence"``
    treats every non-empty value as true, the behaviour of a truthiness test."""
    if mode == "presence":
        return f"CASE WHEN {t} IS NOT NULL THEN true END"
    return f"CASE WHEN {t} IN ('1', 'true') THEN true WHEN {t} IN ('0', 'false') THEN false END"


def date_sql(t: str) -> str:
    """ISO date 'YYYY-MM-DD' only; impossible calendar dates give NULL."""
    return f"CASE WHEN {t} RLIKE {sql_str(DATE_FORM)} THEN try_cast({t} AS DATE) END"


def datetime_sql(t: str) -> str:
    """ISO timestamp without zone; fraction digits beyond six are cut, not rounded."""
    cut = (
        f"regexp_replace({t}, {sql_str(r'^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]{1,6})?[0-9]*\z')}, "
        f"'$1 $2$3')"
    )
    return f"CASE WHEN {t} RLIKE {sql_str(DATETIME_FORM)} THEN try_cast({cut} AS TIMESTAMP_NTZ) END"


def integer_long_sql(t: str, xsd: str) -> str:
    """Integer text as bigint inside the range of ``xsd`` (byte, short or int)."""
    lo, hi = INTEGER_RANGES[xsd]
    v = f"try_cast({t} AS BIGINT)"
    return f"CASE WHEN {t} RLIKE {sql_str(INTEGER_FORM)} AND {v} BETWEEN {lo} AND {hi} THEN {v} END"


def unsigned_sql(t: str) -> str:
    v = f"try_cast({t} AS DECIMAL(38,0))"
    return f"CASE WHEN {t} RLIKE {sql_str(UNSIGNED_FORM)} AND {v} <= {UNSIGNED_MAX}BD THEN CAST({v} AS DECIMAL(20,0)) END"


def floating_sql(t: str, xsd: str = "float") -> str:
    v = f"CASE WHEN {t} RLIKE {sql_str(FLOAT_FORM)} THEN try_cast({t} AS DOUBLE) END"
    return f"CAST({v} AS FLOAT)" if xsd == "float" else v


def convert_sql(t: str, xsd: str, boolean_mode: str = "xsd") -> str:
    """SQL expression converting the text expression ``t`` to the type of ``xsd``;
    NULL when the text does not convert.  Plans built from SQL text need one JVM
    call per projection, which keeps wide tables cheap to plan."""
    if xsd == "string":
        return t
    if xsd == "boolean":
        return boolean_sql(t, boolean_mode)
    if xsd == "date":
        return date_sql(t)
    if xsd == "dateTime":
        return datetime_sql(t)
    if xsd in INTEGER_RANGES:
        return f"CAST({integer_long_sql(t, xsd)} AS {XSD_TO_SPARK[xsd].simpleString().upper()})"
    if xsd == "nonNegativeInteger":
        return unsigned_sql(t)
    if xsd in ("float", "double", "decimal"):
        return floating_sql(t, "float" if xsd == "float" else "double")
    raise ValueError(f"unknown XSD type {xsd!r}")


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def convert(column: str, xsd: str, boolean_mode: str = "xsd") -> Column:
    """Typed value of the text column named ``column``."""
    return F.expr(convert_sql(quoted(column), xsd, boolean_mode))


def fails(text: Column, typed: Column) -> Column:
    """True where a value was given but did not convert."""
    return text.isNotNull() & typed.isNull()
