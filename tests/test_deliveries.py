"""ZIP archives: loading, refusing and withdrawing them, each against a plain-Python walk.
All archives are made up for the test, faults included."""

import datetime as dt
import io
import uuid
import zipfile

import pytest
from gridledger.plans.warehouse import load_warehouse
from gridledger.session import work_root
from gridledger.sources.archives import archive_members, packed_members, read_archives
from gridledger.spec import FieldSpec, Registry, TableSpec

REGISTRY = Registry(
    (
        TableSpec("Items", "Item", (FieldSpec("Id", "int"), FieldSpec("Name")), "Id", 1),
        TableSpec("Changes", "Change", (FieldSpec("Unit"),), None, 2),
    )
)
ARCHIVES = "archive_id bigint, archive string, export_date date, content binary"


def items(*rows):
    return "<Items>" + "".join(f"<Item><Id>{i}</Id><Name>{n}</Name></Item>" for i, n in rows) + "</Items>"


def packed(members, stored=()):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for name, text in members:
            z.writestr(name, text, zipfile.ZIP_STORED if name in stored else None)
    return out.getvalue()


CHANGES = ("Changes_1.xml", "<Changes><Change><Unit>u</Unit></Change></Changes>")


def damaged(content, name):
    """The archive with one byte of a member's data changed."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        at = z.getinfo(name).header_offset + 30 + len(name) + 8
    return content[:at] + bytes([content[at] ^ 255]) + content[at + 1 :]


def deliveries():
    sound = packed([CHANGES, ("Items_2.xml", items((1, "second"), (2, "b"))), ("Items_1.xml", items((1, "later"), ("07", "seven")))], stored=["Items_1.xml"])
    yield 4, "a.zip", 1, sound
    yield 2, "a.zip", 2, packed([("Items_1.xml", items((1, "newer"), (3, "c"), (7, "x"))), CHANGES])
    yield 3, "c.zip", 2, packed([("Items_1.xml", items((4, "d"), ("4,5", "bad"))), CHANGES])
    yield 5, "d.zip", 3, sound[: len(sound) // 2]
    yield 6, "e.zip", 3, packed([("Items_1.xml", items((5, "e"))), ("Read me.txt", "?"), ("Unknown_1.xml", "<Unknown/>"), CHANGES])
    yield 7, "f.zip", 3, packed([("Items_1.xml", items((6, "f")))])
    yield 8, "g.zip", 4, damaged(packed([CHANGES, ("Items_1.xml", items(*((i, "g") for i in range(50, 90))))]), "Items_1.xml")
    yield 9, "h.zip", 4, packed([("Items_1.txt", "?"), CHANGES])
    yield 10, "i.zip", 5, packed([CHANGES, ("Items_1.xml", "<Other><Item><Id>1</Id></Item></Other>"), ("Items_2.xml", "<Items><Item>")])
    yield 1, "j.zip", 6, packed([("Items_1.xml", items((3, "again"), (8, "h"))), CHANGES])


@pytest.fixture(scope="module")
def archives(spark):
    rows = [(i, name, dt.date(2024, 5, day), content) for i, name, day, content in deliveries()]
    return spark.createDataFrame(rows, ARCHIVES).repartition(2)


def new_root(spark):
    return f"{work_root(spark)}/test-zip-{uuid.uuid4().hex[:8]}"


def stored(wh):
    return {r.Id: (r.Name, r._archive_ord) for r in wh.stored("Item").collect()}


def test_directory_and_files(spark, archives, tmp_path):
    for row in archives.collect():
        (tmp_path / f"{row.archive_id}_202405{row.export_date.day:02}.zip").write_bytes(row.content)
    files = read_archives(spark, str(tmp_path))
    names = [r.archive for r in files.orderBy("archive_id").select("archive").collect()]
    assert names == sorted(names, key=lambda n: (n[-12:], n)) and len(names) == 10
    members = archive_members(files.where("archive like '4_%'")).orderBy("member_ord").collect()
    assert [(m.member_ord, m.member, m.method) for m in members] == [(0, "Changes_1.xml", 8), (1, "Items_2.xml", 8), (2, "Items_1.xml", 0)]
    assert archive_members(archives.where("archive_id = 5")).first().member is None
    with pytest.raises(zipfile.BadZipFile):
        list(packed_members(b""))
    assert load_warehouse(spark, archive_members(archives.limit(0)), REGISTRY, new_root(spark)).table("Item").count() == 0
