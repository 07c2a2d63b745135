"""Census lookup: municipality keys and population from the census flat file.

The census publishes 12-character regional keys (ARS); the register uses
8-character municipality keys (AGS), which are the first five and the last three
characters of the ARS.  Keys stay text so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

CENSUS_TABLE = "Zensus2022"
CENSUS_SCHEMA = "AGS string, Gemeinde string, AnzahlPersonen bigint"
UINT32_MAX = 4294967295


def ars_to_ags(ars: Column) -> Column:
    """8-character municipality key of a 12-character regional key; NULL otherwise."""
    return F.when(F.length(ars) == 12, F.concat(F.substring(ars, 1, 5), F.substring(ars, 10, 3)))


def census_csv_scan(census_flat: DataFrame) -> DataFrame:
    """AGS, Gemeinde and AnzahlPersonen as text, one row per census row."""
    return census_flat.select(
        ars_to_ags(F.col("variable_attribute_code")).alias("AGS"),
        F.col("variable_attribute_label").alias("Gemeinde"),
        F.col("value_text").alias("AnzahlPersonen"),
    )


def read_census_csv(spark, path: str, sep: str = ",", code="1_variable_attribute_code",
                    label="1_variable_attribute_label", value="value") -> DataFrame:
    """The census flat CSV file, all columns as text, shaped like ``census_flat``."""
    raw = spark.read.option("header", True).option("sep", sep).option("inferSchema", False).csv(path)
    return raw.select(
        F.col(f"`{code}`").alias("variable_attribute_code"),
        F.col(f"`{label}`").alias("variable_attribute_label"),
        F.col(f"`{value}`").alias("value_text"),
    )


def census_count(text: Column) -> Column:
    """Population text as bigint when it is a whole number in the uint32 range."""
    v = F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("decimal(38,0)"))
    return F.when(v <= UINT32_MAX, v.cast("bigint"))


def census_checked(census_flat: DataFrame) -> DataFrame:
    """Census rows with a key, flagged: ``dup`` (key repeats), ``no_name``, ``bad_count``."""
    scan = census_csv_scan(census_flat).where(F.col("AGS").isNotNull())
    n = F.count(F.lit(1)).over(Window.partitionBy("AGS"))
    return scan.select(
        "AGS",
        "Gemeinde",
        F.col("AnzahlPersonen").alias("AnzahlPersonen_text"),
        census_count(F.col("AnzahlPersonen")).alias("AnzahlPersonen"),
        (n > 1).alias("dup"),
    ).withColumns(
        {"no_name": F.col("Gemeinde").isNull(), "bad_count": F.col("AnzahlPersonen").isNull()}
    )


def census_load(census_flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good lookup rows AGS, Gemeinde, AnzahlPersonen; bad rows with reasons)."""
    checked = census_checked(census_flat)
    bad_flag = F.col("dup") | F.col("no_name") | F.col("bad_count")
    good = checked.where(~bad_flag).select("AGS", "Gemeinde", "AnzahlPersonen")
    bad = checked.where(bad_flag).select(
        "AGS", "Gemeinde", F.col("AnzahlPersonen_text").alias("AnzahlPersonen"), "dup", "no_name", "bad_count"
    )
    return good, bad


def census_constraints(census_flat: DataFrame) -> DataFrame:
    """One row: duplicate_keys (distinct repeated keys), null_names, bad_counts."""
    checked = census_checked(census_flat)
    return checked.agg(
        F.count_distinct(F.when(F.col("dup"), F.col("AGS"))).alias("duplicate_keys"),
        F.count_if(F.col("no_name")).alias("null_names"),
        F.count_if(F.col("bad_count")).alias("bad_counts"),
    )


# Reference SQL of the census jobs over the census flat table.
CENSUS_CSV_SCAN_SQL = """
select case when length(variable_attribute_code) = 12
            then left(variable_attribute_code, 5) || right(variable_attribute_code, 3) end as AGS,
       variable_attribute_label as Gemeinde,
       value_text as AnzahlPersonen
from census_flat
"""

CENSUS_LOAD_SQL = """
with s as (""" + CENSUS_CSV_SCAN_SQL + """),
c as (select AGS, Gemeinde, AnzahlPersonen, count(*) over (partition by AGS) as n from s where AGS is not null)
select AGS, Gemeinde, cast(try_cast(AnzahlPersonen as hugeint) as bigint) as AnzahlPersonen
from c
where n = 1 and Gemeinde is not null
  and regexp_full_match(AnzahlPersonen, '[0-9]+')
  and try_cast(AnzahlPersonen as hugeint) <= 4294967295
"""
