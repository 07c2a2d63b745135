"""Parser rules on hand-written member documents (all XML below is made up for the test)."""

import datetime as dt
import random
import tracemalloc
import uuid
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from gridledger.plans.warehouse import load_warehouse
from gridledger.session import work_root
from gridledger.sources.members import loadable_members
from gridledger.sources.xmlscan import CHUNK, document_parts, document_problem, parse_member, scan_document, scan_members, unpacked
from gridledger.spec import FieldSpec, Registry, TableSpec

TYPES = {"Id": "int", "Name": "string", "Ok": "boolean", "Day": "date", "Code": "byte"}


def parse(doc, root="Items", element="Item"):
    if isinstance(doc, str):
        doc = doc.encode("utf-8")
    return parse_member(doc, root, element, TYPES)


def test_fields_in_any_order_and_absent_fields():
    _, ok, mp, rows = parse("<Items><Item><Name>a</Name><Id>1</Id></Item></Items>")
    assert ok and mp == []
    assert rows == [(1, "Item", {"Name": "a", "Id": "1"}, [])]


def test_entities_cdata_spaces_and_attributes():
    _, _, _, rows = parse('<Items><Item><Name lang="de"> a&amp;b<![CDATA[<c>]]> </Name></Item></Items>')
    assert rows[0][2]["Name"] == " a&b<c> "


def test_empty_element_is_null_and_empty_row_is_all_null():
    _, _, _, rows = parse("<Items><Item><Name/></Item><Item/></Items>")
    assert rows[0][2] == {"Name": None}
    assert rows[1][2] == {}


def test_repeated_string_concatenates_and_repeated_number_is_reported():
    _, _, _, rows = parse("<Items><Item><Name>a</Name><Name>b</Name><Code>1</Code><Code>2</Code></Item></Items>")
    fields, problems = rows[0][2], rows[0][3]
    assert fields["Name"] == "ab"
    assert ("repeated", "Code") in problems and ("repeated", "Name") not in problems


def test_undeclared_wrong_case_and_nested():
    _, _, _, rows = parse("<Items><Item><name>x</name><Extra>1</Extra><Name><b>a</b></Name></Item></Items>")
    problems = rows[0][3]
    assert ("undeclared", "name") in problems and ("undeclared", "Extra") in problems
    assert ("nested", "Name") in problems


def test_several_elements_in_one_field_are_one_problem():
    _, _, _, rows = parse("<Items><Item><Name><b>a</b><i>b</i></Name></Item></Items>")
    assert rows[0][3] == [("nested", "Name")]


def test_wrong_root_and_foreign_row():
    tag, ok, mp, rows = parse("<Other><Item><Id>1</Id></Item><Thing/></Other>")
    assert tag == "Other" and not ok and ("wrong_root", None) in mp
    assert rows[1][3] == [("foreign_row", "Thing")]


def test_indentation_allowed_but_other_stray_text_reported():
    _, _, mp, rows = parse("<Items>\n  <Item>\n    <Id>1</Id>\n  </Item>\n</Items>\n")
    assert mp == [] and rows[0][3] == []
    _, _, mp, rows = parse("<Items>junk<Item>x<Id>1</Id></Item></Items>")
    assert ("stray_text", None) in mp and ("stray_text", None) in rows[0][3]


def test_truncated_member_is_malformed_without_rows():
    _, ok, mp, rows = parse("<Items><Item><Id>1</Id></Item><Item><Id>2")
    assert mp == [("malformed", None)] and rows == [] and not ok


def test_utf16_with_byte_order_mark():
    doc = '<?xml version="1.0" encoding="UTF-16"?><Items><Item><Name>Grüße</Name></Item></Items>'.encode("utf-16")
    _, ok, _, rows = parse(doc)
    assert ok and rows[0][2]["Name"] == "Grüße"


def test_empty_root_has_no_rows():
    _, ok, mp, rows = parse('<?xml version="1.0"?><Items></Items>')
    assert ok and mp == [] and rows == []


def test_field_named_like_the_row_element():
    types = {"Rolle": "string", "Id": "int"}
    _, ok, _, rows = parse_member(b"<Rollen><Rolle><Id>1</Id><Rolle>x</Rolle></Rolle></Rollen>", "Rollen", "Rolle", types)
    assert ok and rows == [(1, "Rolle", {"Id": "1", "Rolle": "x"}, [])]


def deflated(content):
    pack = zlib.compressobj(9, zlib.DEFLATED, -15)
    return pack.compress(content) + pack.flush()


def test_packed_members_are_read_in_chunks_and_damage_is_found():
    content = b"<Items>" + b"<Item><Id>1</Id></Item>" * 200_000 + b"</Items>"
    data, crc = deflated(content), zlib.crc32(content)
    chunks = list(unpacked(data, 8, crc))
    assert b"".join(chunks) == content and max(map(len, chunks)) <= CHUNK
    for broken, method in ((data[:-9], 8), (data[:100] + b"\0\0" + data[102:], 8), (data, 99), (data, -1)):
        assert document_problem(unpacked(broken, method, crc)) in ("damaged", "malformed")
    assert document_problem(unpacked(content, 0, crc + 1)) == "damaged"


def test_memory_does_not_grow_with_the_member():
    def peak(n):
        chunks = lambda: (b"<Items>" if i == 0 else b"</Items>" if i == n else b"<Item><Name>abcdefgh</Name></Item>" * 1000 for i in range(n + 1))
        tracemalloc.start()
        assert sum(1 for _ in scan_document(chunks, "Items", "Item", TYPES)) == (n - 1) * 1000 + 1
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(60) < 1.5 * peak(6)


# Closing tags that end no row stand in a comment, in CDATA and inside a row of a field with the row's name.
TRICKY = ["<Item><Name>a</Name></Item>", "<!-- </Item> -->", "<Item><Name><![CDATA[</Item>]]></Name></Item>", "<Item><Item>x</Item><Id>2</Id></Item>", "\n ", "<Item/>"]


@pytest.mark.parametrize("codec", ["utf-8", "utf-16"])
def test_parts_hold_the_rows_of_the_whole(codec):
    draw = random.Random(1)
    body = "".join(draw.choice(TRICKY) for _ in range(3000))
    content = f'<?xml version="1.0" encoding="{codec}"?><!-- é --><Items a="1">{body}</Items>'.encode(codec)
    parts = list(document_parts([content[i : i + 5000] for i in range(0, len(content), 5000)], "Item", 9000))
    assert len(parts) > 5
    rows = [r[1:] for part in parts for r in parse(bytes(part))[3]]
    assert rows == [r[1:] for r in parse(content)[3]]


def test_a_member_split_over_tasks_gives_the_same_rows(spark):
    registry = Registry((TableSpec("Items", "Item", (FieldSpec("Id", "int"), FieldSpec("Name")), "Id", 1),))
    big = "<Items>stray" + "".join(f"<Item><Id>{i}</Id><Name>n{i}</Name></Item>" for i in range(2000)) + "</Items>"
    texts = [big, big[:-3], "<Items><Item><Id>x</Id></Item></Items>"]
    rows = [("a.zip", dt.date(2024, 1, 6), i, f"Items_{i}.xml", len(t), t.encode()) for i, t in enumerate(texts)]
    members = spark.createDataFrame(rows, "archive string, export_date date, member_ord bigint, member string, size bigint, content binary")

    def load(part_bytes):
        wh = load_warehouse(spark, members, registry, f"{work_root(spark)}/test-split-{uuid.uuid4().hex[:8]}", part_bytes=part_bytes)
        scanned = wh.raw().select("member", "row", "tag", F.to_json("fields"), "part").collect()
        results = [{tuple(r) for r in df.collect()} for df in (wh.stored("Item"), wh.findings(), wh.report())]
        return {tuple(r)[:4] for r in scanned if r.row}, results, {r.part for r in scanned}

    whole, split = load(1 << 30), load(10_000)
    assert split[:2] == whole[:2] and whole[2] == {0} and len(split[2]) > 5


def test_members_of_one_row_group_are_parsed_by_several_tasks(spark, tmp_path):
    # Made-up members; pyarrow writes them as a single row group.
    registry = Registry((TableSpec("Items", "Item", (FieldSpec("Id", "int"),), "Id", 1),))
    docs = [f"<Items><Item><Id>{i}</Id></Item></Items>".encode() for i in range(64)]
    members = [
        {"archive": "e.zip", "export_date": dt.date(2024, 1, 6), "member_ord": i, "member": f"Items_{i}.xml", "size": len(d), "content": d}
        for i, d in enumerate(docs)
    ]
    pq.write_table(pa.Table.from_pylist(members), tmp_path / "members.parquet")
    small = {"spark.sql.files.maxPartitionBytes": "256", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        read = spark.read.parquet(str(tmp_path / "members.parquet"))
        assert read.rdd.getNumPartitions() >= 4  # of which one holds all rows
        rows = scan_members(loadable_members(read, registry), registry, min_partitions=4).where("row IS NOT NULL")
        found = rows.select(F.col("fields")["Id"].cast("int").alias("id"), F.spark_partition_id().alias("task")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sorted(r.id for r in found) == list(range(64))
    assert len({r.task for r in found}) == 4
