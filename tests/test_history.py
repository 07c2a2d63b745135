"""Key histories over a small made-up register of three exports, each compared
with a plain-Python walk over the same rows."""

import datetime as dt
import uuid

import pytest

from pyspark.sql import functions as F

from gridledger.plans.history import duplicate_key_report, export_diff, merge_latest, unit_version_history
from gridledger.plans.warehouse import Warehouse, warehouse_for
from gridledger.session import work_root

D1, D2, D3 = dt.date(2024, 1, 6), dt.date(2024, 4, 6), dt.date(2024, 7, 6)
T1, T2 = "2023-01-01T10:00:00", "2024-03-01T08:30:00"

# Per export: members (in directory order) of (key, gross capacity text, update text) rows.
EXPORTS = {
    "e1.zip": (D1, [
        [("U1", "1.5", T1), ("U2", "3", T1), ("U4", "7", T1), ("U4", "7", T1)],
        [("U5", None, T1)],
    ]),
    "e2.zip": (D2, [
        [("U1", "1.5", T1), ("U3", "2", T1), ("U4", "7", T1)],
        [("U3", "9", T2), ("U5", None, T1)],
    ]),
    "e3.zip": (D3, [
        [("U1", "2.5", T2), ("U2", "3", T1), ("U4", "7", T1), ("U6", "x", T1)],
        [("U6", "4", T1)],
    ]),
}


def unit_xml(key, gross, upd):
    g = "" if gross is None else f"<Bruttoleistung>{gross}</Bruttoleistung>"
    return f"<Unit><EinheitMastrNummer>{key}</EinheitMastrNummer>{g}<DatumLetzteAktualisierung>{upd}</DatumLetzteAktualisierung></Unit>"


@pytest.fixture(scope="module")
def data_dir(spark):
    d = f"{work_root(spark)}/test-history-{uuid.uuid4().hex[:8]}"
    members = []
    for archive, (date, parts) in EXPORTS.items():
        for i, rows in enumerate(parts):
            body = ("<Units>" + "".join(unit_xml(*r) for r in rows) + "</Units>").encode()
            members.append((archive, date, i, f"Units_{i + 1}.xml", len(body), body))
    spark.createDataFrame(
        members, "archive string, export_date date, member_ord bigint, member string, size bigint, content binary"
    ).write.parquet(f"{d}/export_members.parquet")
    fields = [("EinheitMastrNummer", "string"), ("Bruttoleistung", "float"), ("DatumLetzteAktualisierung", "dateTime")]
    spark.createDataFrame(
        [(1, "Units", "Unit", "EinheitMastrNummer", i + 1, f, t) for i, (f, t) in enumerate(fields)],
        "registry_ord int, root string, element string, primary_key string, field_ord int, field string, xsd_type string",
    ).write.parquet(f"{d}/spec_fields.parquet")
    spark.createDataFrame(
        [],
        "statistics_code string, period string, variable_code string, variable_attribute_code string, "
        "variable_attribute_label string, value_variable_code string, value_text string",
    ).write.parquet(f"{d}/census_flat.parquet")
    return d


def typed(gross, upd):
    g = None if gross is None else float(gross)
    return (g, dt.datetime.fromisoformat(upd))


def good_rows():
    """(archive, date, member_ord, row, key, typed value) of rows whose texts convert."""
    out = []
    for archive, (date, parts) in EXPORTS.items():
        for m, rows in enumerate(parts):
            for r, (k, g, u) in enumerate(rows):
                try:
                    out.append((archive, date, m, r, k, typed(g, u)))
                except ValueError:
                    pass
    return out


def firsts():
    """Per export date, the first good row of each key in member and row order."""
    by = {}
    for archive, date, m, r, k, v in sorted(good_rows(), key=lambda x: (x[1], x[2], x[3])):
        by.setdefault(date, {}).setdefault(k, v)
    return by


def test_export_diff_matches_walk(spark, data_dir):
    f = firsts()
    old, new = f[D2], f[D3]
    brute = set()
    for k in old.keys() | new.keys():
        if k not in old:
            brute.add((k, "added"))
        elif k not in new:
            brute.add((k, "removed"))
        elif old[k] != new[k]:
            brute.add((k, "changed"))
    got = {(r.EinheitMastrNummer, r.change) for r in export_diff(spark, data_dir, table="Unit").collect()}
    assert got == brute
    assert ("U1", "changed") in got and ("U2", "added") in got and ("U5", "removed") in got


def test_version_history_matches_walk(spark, data_dir):
    f = firsts()
    dates = sorted(f)
    brute = set()
    for k in {k for d in dates for k in f[d]}:
        i = 0
        while i < len(dates):
            v = f[dates[i]].get(k)
            if v is None:
                i += 1
                continue
            j = i + 1
            while j < len(dates) and f[dates[j]].get(k) == v:
                j += 1
            to = dates[j] if j < len(dates) else None
            brute.add((k, dates[i], to, v[1], v[0], to is None))
            i = j
    got = {
        (r.EinheitMastrNummer, r.valid_from, r.valid_to, r.DatumLetzteAktualisierung,
         None if r.Bruttoleistung is None else float(r.Bruttoleistung), r.is_current)
        for r in unit_version_history(spark, data_dir, table="Unit").collect()
    }
    assert got == brute
    # U2 is absent from the middle export: two versions, the first closed by the gap.
    assert {(v[1], v[2]) for v in got if v[0] == "U2"} == {(D1, D2), (D3, None)}


def test_duplicate_key_report_matches_walk(spark, data_dir):
    groups = {}
    for archive, date, m, r, k, v in good_rows():
        groups.setdefault((archive, k), []).append((m, r, v))
    brute = set()
    for (archive, k), xs in groups.items():
        if len(xs) > 1:
            first = min(xs)
            brute.add((archive, "Unit", k, len(xs), len({x[2] for x in xs}), f"Units_{first[0] + 1}.xml"))
    got = {tuple(r) for r in duplicate_key_report(spark, data_dir).collect()}
    assert got == brute
    # The bad copy of U6 is not a duplicate; U3's two copies differ, U4's are equal.
    assert not any(g[2] == "U6" for g in got)


def test_merge_keeps_the_latest_update_and_repeats_change_nothing(spark, data_dir):
    rank = lambda r: (r[1][2], r[0])
    rows, best = [], {}
    for n, (archive, (date, parts)) in enumerate(EXPORTS.items()):
        for i, part in enumerate(parts):
            rows += [((n, i, j), r, date) for j, r in enumerate(part) if r[1] != "x"]
    for at, r, date in rows:
        if r[0] not in best or rank((at, r)) > rank(best[r[0]][:2]):
            best[r[0]] = (at, r, date)
    got = {r.EinheitMastrNummer: (r.Bruttoleistung, r._export_date) for r in merged(spark, data_dir, 1).collect()}
    assert got == {k: (r[1] and float(r[1]), date) for k, (_, r, date) in best.items()}
    assert {tuple(r) for r in merged(spark, data_dir, 2).collect()} == {tuple(r) for r in merged(spark, data_dir, 1).collect()}


def merged(spark, data_dir, times):
    loaded = warehouse_for(spark, data_dir)
    wh = Warehouse(spark, f"{work_root(spark)}/test-merge-{uuid.uuid4().hex[:8]}", loaded.registry)
    for archive in EXPORTS:
        for _ in range(times):
            wh = merge_latest(wh, "Unit", loaded.typed("Unit").where(F.col("archive") == archive))
    return wh.stored("Unit")
