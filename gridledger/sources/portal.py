"""Download-page snapshots: find the export archive link in each page."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import read_source

DEFAULT_HOST = "download.register.example"
# File name stem of a full register export on the download host.
EXPORT_STEM = "Gesamtdatenexport_"


def export_url_pattern(host: str = DEFAULT_HOST) -> str:
    """Case-sensitive HTTPS link to a full export archive: stem, digits, underscores
    and dots, then '.zip'."""
    return "https://" + re.escape(host) + "/" + EXPORT_STEM + r"[0-9_.]+\.zip"


def extract_export_url(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """page_id, fetched_at and the first export link in the page (NULL without one)."""
    return pages.select(
        "page_id",
        F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
        F.regexp_substr("html", F.lit(export_url_pattern(host))).alias("url"),
    )


def latest_export_url(pages: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """The link of the most recent snapshot that has one (ties: greatest page_id).

    A global ``max_by`` aggregate: each task keeps its own best row, so only one
    row per task reaches the final merge."""
    found = extract_export_url(pages, host).where(F.col("url").isNotNull())
    best = found.agg(
        F.max_by(F.struct("fetched_at", "url", "page_id"), F.struct("fetched_at", "page_id")).alias("b")
    )
    return best.where(F.col("b").isNotNull()).select("b.fetched_at", "b.url", "b.page_id")


def extract_export_url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_export_url(read_source(spark, data_dir, "portal_pages"))


def latest_export_url_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_export_url(read_source(spark, data_dir, "portal_pages"))


EXTRACT_EXPORT_URL_SQL = """
select page_id, cast(fetched_at as timestamp) as fetched_at,
       nullif(regexp_extract(html, 'https://download\\.register\\.example/Gesamtdatenexport_[0-9_.]+\\.zip'), '') as url
from portal_pages
"""

LATEST_EXPORT_URL_SQL = """
with u as (""" + EXTRACT_EXPORT_URL_SQL + """)
select fetched_at, url, page_id from u where url is not null
order by fetched_at desc, page_id desc limit 1
"""
