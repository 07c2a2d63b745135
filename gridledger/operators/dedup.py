"""Key maintenance: first-wins dedup, insert-ignore append, and latest-wins merge.

First-wins is a ``row_number() == 1`` window per key ordered by load order.  Spark
plans it with a partial ``WindowGroupLimit`` before the shuffle, so each map task
already keeps one row per key and a hot key costs no more than a cold one.
Insert-ignore is a left-anti join of incoming keys against stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from .conform import ORDER


def first_per_key(rows: DataFrame, key: str, order: tuple[str, ...] = ORDER) -> DataFrame:
    """The first row per non-NULL key in ``order`` (whole rows, deterministic)."""
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def last_per_key(rows: DataFrame, key: str, order: list) -> DataFrame:
    """The row ranked first by ``order`` (a list of sort columns, e.g. descending)."""
    w = Window.partitionBy(key).orderBy(*order)
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def insert_ignore(stored_keys: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Incoming rows (already one per key) whose key is not stored yet; NULL keys never enter."""
    return incoming.where(F.col(key).isNotNull()).join(
        stored_keys.select(key).where(F.col(key).isNotNull()), key, "left_anti"
    )
