"""Jobs over the provided source tables, compared with DuckDB SQL of the same tables."""

import datetime as dt

import duckdb
import pytest

from gridledger.plans import loading as L
from gridledger.sources import portal as P
from gridledger.sources.census import CENSUS_LOAD_SQL, CENSUS_CSV_SCAN_SQL
from gridledger.sources.members import ARCHIVE_MANIFEST_SQL, REJECT_NON_XML_SQL, ROUTE_MEMBERS_SQL


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def duck(sf, sql):
    con = duckdb.connect()
    for t in ("export_members", "spec_fields", "census_flat", "portal_pages"):
        con.execute(f"create view {t} as select * from '{sf}/{t}.parquet'")
    return con.execute(sql).fetchall()


def norm(rows):
    def v(x):
        if isinstance(x, dt.datetime):
            return x.replace(tzinfo=None)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize(
    "job, sql",
    [
        (L.archive_manifest, ARCHIVE_MANIFEST_SQL),
        (L.reject_non_xml, REJECT_NON_XML_SQL),
        (L.route_members, ROUTE_MEMBERS_SQL),
        (L.census_csv_scan, CENSUS_CSV_SCAN_SQL),
        (P.extract_export_url_job, P.EXTRACT_EXPORT_URL_SQL),
        (P.latest_export_url_job, P.LATEST_EXPORT_URL_SQL),
    ],
)
def test_job_matches_sql(spark, sf, job, sql):
    got = [tuple(r) for r in job(spark, sf).collect()]
    assert norm(got) == norm(duck(sf, sql))


def test_census_load_matches_sql(spark, sf):
    from gridledger.sources.census import census_load
    from gridledger.session import read_source

    good, _ = census_load(read_source(spark, sf, "census_flat"))
    assert norm([tuple(r) for r in good.collect()]) == norm(duck(sf, CENSUS_LOAD_SQL))
