"""End-to-end load of a small hand-built register (made-up members), checked against
a brute-force computation in plain Python."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from gridledger.plans.warehouse import load_warehouse
from gridledger.session import work_root
from gridledger.sources.members import archive_coverage, load_order, route_members
from gridledger.spec import FieldSpec, Registry, TableSpec

REGISTRY = Registry(
    (
        TableSpec("Items", "Item", (FieldSpec("Id", "int"), FieldSpec("Name"), FieldSpec("At", "dateTime")), "Id", 1),
        TableSpec("Changes", "Change", (FieldSpec("Unit"), FieldSpec("Kind", "short")), None, 2),
    )
)

D1, D2 = dt.date(2024, 1, 6), dt.date(2024, 4, 6)


def item(i, name, at="2020-01-01T00:00:00"):
    return f"<Item><Id>{i}</Id><Name>{name}</Name><At>{at}</At></Item>"


def members_frame(spark):
    # Member position, not name order, decides which copy of key 3 wins.
    a1 = [
        (0, "Items_10.xml", "<Items>" + item(1, "a") + item(3, "first") + "</Items>"),
        (1, "Items_2.xml", "<Items>" + item(3, "second") + item(2, "b") + "<Item/>" + "</Items>"),
        (2, "Changes_1.xml", "<Changes><Change><Unit>u</Unit><Kind>1</Kind></Change><Change><Unit>u</Unit><Kind>1</Kind></Change></Changes>"),
        (3, "Notes.txt", "text"),
    ]
    a2 = [
        (0, "Items_1.xml", "<Items>" + item(1, "newer", "2024-01-01T00:00:00") + item(4, "d") + item(5, "bad", "2020") + "</Items>"),
        (1, "Items_3.xml", "<Items>" + item(6, "lost"),),
        (2, "Changes_1.xml", "<Changes><Change><Unit>u</Unit><Kind>1</Kind></Change></Changes>"),
    ]
    rows = [("e1.zip", D1, o, m, len(c), c.encode()) for o, m, c in a1]
    rows += [("e2.zip", D2, o, m, len(c), c.encode()) for o, m, c in a2]
    return spark.createDataFrame(
        rows, "archive string, export_date date, member_ord bigint, member string, size bigint, content binary"
    )


@pytest.fixture(scope="module")
def loaded(spark):
    root = f"{work_root(spark)}/test-load-{uuid.uuid4().hex[:8]}"
    return load_warehouse(spark, members_frame(spark), REGISTRY, root)


def test_first_wins_in_load_order(loaded):
    rows = {r.Id: r.Name for r in loaded.table("Item").collect()}
    # Key 3: 'first' is in member_ord 0 (Items_10.xml); key 1 keeps the earlier export.
    assert rows == {1: "a", 2: "b", 3: "first", 4: "d"}


def test_keyless_rows_all_kept(loaded):
    assert loaded.table("Change").count() == 3


def test_report_law_and_counts(loaded):
    rep = {r.table: r for r in loaded.report().collect()}
    item = rep["Item"]
    assert item.rows_read == item.rows_stored + item.duplicates_dropped + item.bad_rows
    # Read: 2 + 3 + 3 rows; the truncated member counts none.  Bad: the empty row and Id 5.
    assert (item.rows_read, item.rows_stored, item.bad_rows) == (8, 4, 2)
    kinds = {r.kind for r in loaded.findings().collect()}
    assert {"malformed", "null_key", "cast"} <= kinds


def test_second_load_adds_nothing(spark, loaded):
    again = load_warehouse(spark, members_frame(spark), REGISTRY, loaded.root)
    assert again.table("Item").count() == 4
    assert again.table("Change").count() == 3
    report = {r.table: r for r in again.report().collect()}["Item"]
    assert (report.rows_read, report.rows_stored, report.duplicates_dropped, report.bad_rows) == (8, 0, 6, 2)


def test_integer_keys_are_compared_by_value(spark):
    content = "<Items>" + item("07", "first") + item("7", "second") + item("+7", "third") + "</Items>"
    row = ("e1.zip", D1, 0, "Items_1.xml", len(content), content.encode())
    members = spark.createDataFrame([row], members_frame(spark).schema)
    stored = load_warehouse(spark, members, REGISTRY, f"{work_root(spark)}/test-load-{uuid.uuid4().hex[:8]}")
    assert [(r.Id, r.Name) for r in stored.table("Item").collect()] == [(7, "first")]


def test_routing_and_coverage(spark):
    m = members_frame(spark)
    routed = {(r.archive, r.member): r.table for r in route_members(m, REGISTRY).collect()}
    assert routed[("e1.zip", "Notes.txt")] is None and routed[("e1.zip", "Items_2.xml")] == "Item"
    cov = {(r.archive, r.kind, r.member) for r in archive_coverage(m, REGISTRY).collect()}
    assert ("e1.zip", "no_spec", "Notes.txt") in cov
    order = {(r.archive, r.member): r.load_pos for r in load_order(m, REGISTRY).collect()}
    brute = sorted(
        [(r.export_date, 1 if r.member.startswith("Items") else 2, r.member_ord, r.archive, r.member)
         for r in m.collect() if r.member.endswith(".xml")]
    )
    assert order == {(a, mem): i + 1 for i, (_, _, _, a, mem) in enumerate(brute)}
