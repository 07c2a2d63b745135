"""Distributed scan of register XML members into one row per row element.

Each member is a flat three-level document: a root element, its row elements and
text-only field elements.  The scan runs ``mapInArrow`` over the member table, so
every task streams its members through the standard library's expat parser and
returns Arrow batches; all further work (casts, checks, dedup) is JVM-side.

Members are unpacked and parsed in chunks, and rows leave as they complete, so the
memory that parsing takes doesn't grow with the member.  Very large members are first
cut behind row elements into documents of their own, which several tasks parse.

Output (``SCAN_SCHEMA``): provenance, ``row`` (1-based position of the root
child), ``tag`` (its element name), ``member_ok`` (root matched), ``fields``
(map of field tag to text, NULL for empty elements) and ``problems``
(``kind, field`` pairs found in that row).  Every member also yields one marker
row with ``row`` NULL that carries member-level findings (malformed or damaged
document, wrong root, stray text between rows), so no finding is lost when a member
has no rows.
"""

from __future__ import annotations

import zlib
from typing import Callable, Iterable, Iterator
from xml.parsers import expat

import pyarrow as pa

from pyspark.sql import DataFrame, Window, functions as F

from .._shipping import ship_by_value
from ..spec import Registry

ship_by_value(__name__)

SCAN_SCHEMA = (
    "archive_ord bigint, archive string, export_date date, member string, member_ord bigint, "
    "table string, table_ord int, part int, row bigint, tag string, member_ok boolean, "
    "fields map<string,string>, problems array<struct<kind:string,field:string>>"
)

_PROBLEM = pa.struct([("kind", pa.string()), ("field", pa.string())])
_ARROW_SCHEMA = pa.schema(
    [
        ("archive_ord", pa.int64()),
        ("archive", pa.string()),
        ("export_date", pa.date32()),
        ("member", pa.string()),
        ("member_ord", pa.int64()),
        ("table", pa.string()),
        ("table_ord", pa.int32()),
        ("part", pa.int32()),
        ("row", pa.int64()),
        ("tag", pa.string()),
        ("member_ok", pa.bool_()),
        ("fields", pa.map_(pa.string(), pa.string())),
        ("problems", pa.list_(_PROBLEM)),
    ]
)
META = _ARROW_SCHEMA.names[:8]
PART = ["archive_ord", "archive", "member_ord", "part"]

ROWS_PER_BATCH = 4096
CHUNK = 1 << 20
#: Members above this size are cut into parts of about this size.
PART_BYTES = 64 << 20
#: Bytes of members that a task parses, about.
TASK_BYTES = 32 << 20
STORED, DEFLATED = 0, 8


class DamagedMember(Exception):
    """The packed bytes of a member can't be unpacked."""


def unpacked(content: bytes, method: int | None = None, crc: int | None = None) -> Iterator[bytes]:
    """The bytes of a member in chunks; ``method`` is that of its ZIP entry, or None if it isn't packed."""
    view = memoryview(content if content is not None else b"")
    check = 0
    if method in (None, STORED):
        chunks: Iterable = (view[i : i + CHUNK] for i in range(0, len(view), CHUNK))
    elif method == DEFLATED:
        chunks = _inflated(view)
    else:
        raise DamagedMember(f"method {method}")
    for chunk in chunks:
        if crc is not None:
            check = zlib.crc32(chunk, check)
        yield bytes(chunk)
    if crc is not None and check != crc:
        raise DamagedMember("checksum")


def _inflated(view: memoryview) -> Iterator[bytes]:
    inflate = zlib.decompressobj(-zlib.MAX_WBITS)
    try:
        for i in range(0, len(view), CHUNK):
            rest = view[i : i + CHUNK]
            while rest and not inflate.eof:
                yield inflate.decompress(rest, CHUNK)
                rest = inflate.unconsumed_tail
        while not inflate.eof and (more := inflate.decompress(b"", CHUNK)):
            yield more
    except zlib.error as e:
        raise DamagedMember(str(e)) from e
    if not inflate.eof:
        raise DamagedMember("truncated")


def document_problem(chunks: Iterable[bytes]) -> str | None:
    """'damaged', 'malformed' or None.  Without callbacks the parser runs at C speed, so a
    whole member is checked before its first row is used."""
    check = expat.ParserCreate()
    try:
        for chunk in chunks:
            check.Parse(chunk, False)
        check.Parse(b"", True)
    except expat.ExpatError:
        return "malformed"
    except DamagedMember:
        return "damaged"
    return None


def document_rows(chunks: Iterable[bytes], root: str, element: str, field_types: dict[str, str]):
    """Rows ``(position, tag, root matched, fields, problems)`` of a well-formed document as they
    complete, and at last ``(None, root tag, root matched, None, member problems)``.  Encoding is
    detected by expat from the byte-order mark or declaration, never decoded beforehand."""
    state = {
        "depth": 0,
        "root_tag": None,
        "pos": 0,
        "row": None,  # [tag, {field: [pieces]}, problems, seen-count, foreign]
        "field": None,
        "nested_in": None,
    }
    member_problems: list = []
    rows: list = []

    def start(name, _attrs):
        d = state["depth"]
        if d == 0:
            state["root_tag"] = name
            if name != root:
                member_problems.append(("wrong_root", None))
        elif d == 1:
            state["pos"] += 1
            problems = []
            foreign = name != element
            if foreign:
                problems.append(("foreign_row", name))
            state["row"] = [name, {}, problems, {}, foreign]
        elif d == 2:
            row = state["row"]
            state["field"] = name
            if not row[4]:
                seen = row[3]
                seen[name] = seen.get(name, 0) + 1
                xsd = field_types.get(name)
                if xsd is None:
                    if seen[name] == 1:
                        row[2].append(("undeclared", name))
                elif seen[name] == 2 and xsd != "string":
                    row[2].append(("repeated", name))
            row[1].setdefault(name, [])
        else:
            row = state["row"]
            if state["nested_in"] is None and not row[4] and ("nested", state["field"]) not in row[2]:
                row[2].append(("nested", state["field"]))
            if state["nested_in"] is None:
                state["nested_in"] = d
        state["depth"] = d + 1

    def end(name):
        d = state["depth"] - 1
        state["depth"] = d
        if d == 1:
            tag, pieces, problems, _seen, _foreign = state["row"]
            fields = {}
            for k, parts in pieces.items():
                text = "".join(parts)
                fields[k] = text if text != "" else None
            rows.append((state["pos"], tag, fields, problems))
            state["row"] = None
        elif d == 2:
            state["field"] = None
        elif state["nested_in"] is not None and d == state["nested_in"]:
            state["nested_in"] = None

    def chars(data):
        d = state["depth"]
        if d == 3 and state["nested_in"] is None:
            state["row"][1][state["field"]].append(data)
        elif d in (1, 2) and data.strip() != "":
            if d == 1:
                if ("stray_text", None) not in member_problems:
                    member_problems.append(("stray_text", None))
            elif ("stray_text", None) not in state["row"][2]:
                state["row"][2].append(("stray_text", None))

    p = expat.ParserCreate()
    p.buffer_text = True
    p.StartElementHandler = start
    p.EndElementHandler = end
    p.CharacterDataHandler = chars
    for chunk in chunks:
        p.Parse(chunk, False)
        ok = state["root_tag"] == root
        yield from ((pos, tag, ok, fields, problems) for pos, tag, fields, problems in rows)
        rows.clear()
    p.Parse(b"", True)
    yield None, state["root_tag"], state["root_tag"] == root, None, member_problems


def scan_document(chunks: Callable[[], Iterable[bytes]], root: str, element: str, field_types: dict[str, str]):
    """``document_rows`` of a member that may be damaged or malformed; such a one has no rows,
    only its marker.  ``chunks`` starts to read the member anew each time it is called."""
    problem = document_problem(chunks())
    if problem:
        yield None, None, False, None, [(problem, None)]
    else:
        yield from document_rows(chunks(), root, element, field_types)


def parse_member(content: bytes, root: str, element: str, field_types: dict[str, str]):
    """A whole member document at once: ``(root_tag, member_ok, member_problems, rows)`` where
    ``rows`` is a list of ``(position, tag, fields, problems)``."""
    *rows, (_, root_tag, ok, _, member_problems) = scan_document(lambda: unpacked(content), root, element, field_types)
    return root_tag, ok, member_problems, [(pos, tag, fields, problems) for pos, tag, _, fields, problems in rows]


# -- very large members --------------------------------------------------------

def _root_start(start: bytes) -> tuple[str, int] | None:
    """The root element's name and the length of all up to its first child or text."""
    seen: list = []
    p = expat.ParserCreate()

    def root(name, _attrs):
        seen.append(name)
        p.StartElementHandler = p.EndElementHandler = p.CharacterDataHandler = p.CommentHandler = next_event

    def next_event(*_):
        if len(seen) == 1:
            seen.append(p.CurrentByteIndex)

    p.StartElementHandler = root
    p.Parse(start, False)
    return (seen[0], seen[1]) if len(seen) > 1 else None


def _cut(head: bytes, body: bytearray, close_row: bytes, close_root: bytes, tries: int = 16) -> int:
    """Where the last row of ``body`` ends, or 0.  The text of a closing tag may also stand in a
    comment, in CDATA or inside a row; then what lies before it isn't a document."""
    end = len(body)
    for _ in range(tries):
        at = body.rfind(close_row, 0, end)
        if at < 0:
            break
        if document_problem([head, body[: at + len(close_row)], close_root]) is None:
            return at + len(close_row)
        end = at + len(close_row) - 1
    return 0


def document_parts(chunks: Iterable[bytes], element: str, part_bytes: int) -> Iterator[bytes]:
    """A well-formed document, cut behind row elements into documents of about ``part_bytes``.
    It stays whole where no cut is found."""
    head, body, wanted = b"", bytearray(), part_bytes
    for chunk in chunks:
        if not head and not body and (found := _root_start(chunk)):
            codec = {b"\xff\xfe": "utf-16-le", b"\xfe\xff": "utf-16-be"}.get(chunk[:2], "utf-8")
            close_row, close_root = (f"</{name}>".encode(codec) for name in (element, found[0]))
            head, chunk = chunk[: found[1]], chunk[found[1] :]
        body += chunk
        while head and len(body) >= wanted:
            at = _cut(head, body[:wanted], close_row, close_root)
            if at:
                yield head + body[:at] + close_root
                del body[:at]
            wanted = part_bytes if at else 2 * wanted
    yield head + body


def split_members(routed: DataFrame, tasks: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """``routed`` members with those above ``part_bytes`` cut into parts, numbered by ``part``.
    Damaged and malformed members stay whole, so that they still give no rows."""
    names = routed.columns

    def cut(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                read = lambda: unpacked(row["content"], row["method"], row["crc"])
                whole = document_problem(read()) is not None
                parts = [row["content"]] if whole else document_parts(read(), row["table"], part_bytes)
                for n, part in enumerate(parts):
                    own = row | {"part": n, "content": bytes(part)} | ({} if whole else {"method": None, "crc": None})
                    yield pa.RecordBatch.from_pylist([own], batch.schema)

    large = F.coalesce(F.col("size"), F.lit(0)) > part_bytes
    spread = routed.where(large).repartition(tasks, *PART)
    return routed.where(~large).unionByName(spread.mapInArrow(cut, routed.schema).select(*names))


def _scan_batches(batches: Iterator[pa.RecordBatch], specs: dict) -> Iterator[pa.RecordBatch]:
    cols: dict[str, list] = {n: [] for n in _ARROW_SCHEMA.names}

    def flush():
        batch = pa.RecordBatch.from_pydict(cols, schema=_ARROW_SCHEMA)
        for v in cols.values():
            v.clear()
        return batch

    for batch in batches:
        for i in range(batch.num_rows):
            meta = {c: batch.column(c)[i].as_py() for c in META}
            content, method, crc = (batch.column(c)[i].as_py() for c in ("content", "method", "crc"))
            root, field_types, _key = specs[meta["table"]]
            for row, tag, ok, fields, problems in scan_document(lambda: unpacked(content, method, crc), root, meta["table"], field_types):
                for name, value in meta.items():
                    cols[name].append(value)
                cols["row"].append(row)
                cols["tag"].append(tag)
                cols["member_ok"].append(ok)
                cols["fields"].append(None if fields is None else list(fields.items()))
                cols["problems"].append([{"kind": k, "field": f} for k, f in problems])
                if len(cols["row"]) >= ROWS_PER_BATCH:
                    yield flush()
    if cols["row"]:
        yield flush()


def scan_members(routed: DataFrame, registry: Registry, min_partitions: int | None = None, part_bytes: int = PART_BYTES) -> DataFrame:
    """Parse routed XML members into scan rows.  Members come from ``loadable_members``.

    Members are spread over at least ``min_partitions`` tasks (default: the cluster's
    parallelism), and over more where a task would get much above ``TASK_BYTES``.  The
    partitions of the input don't matter: a file of members often is a single row group,
    which one task reads however many partitions Spark makes of the file.  Parts of members
    above ``part_bytes`` are spread as well; their rows are numbered within the part, and
    ``part_offsets`` says how many lie before it.
    """
    specs = registry.as_plain()
    spark = routed.sparkSession
    src = routed.select(*(c for c in META if c != "part"), F.lit(0).alias("part"), "size", "method", "crc", "content")
    largest, total = routed.agg(F.max("size"), F.sum("size")).first()
    tasks = max(min_partitions or spark.sparkContext.defaultParallelism, -(-(total or 0) // TASK_BYTES))
    if (largest or 0) > part_bytes:
        src = split_members(src, tasks, part_bytes)
    src = src.repartition(tasks, *PART)
    return src.mapInArrow(lambda it: _scan_batches(it, specs), SCAN_SCHEMA)


def part_offsets(scan: DataFrame) -> DataFrame:
    """``(archive_ord, archive, member_ord, part, before)``: the rows of a member before each of its later parts."""
    last = scan.where(F.col("row").isNotNull()).groupBy(*PART).agg(F.max("row").alias("n"))
    split = scan.where("part > 0").select(*PART[:3]).distinct()
    earlier = Window.partitionBy(*PART[:3]).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return last.join(split, PART[:3]).withColumn("before", F.sum("n").over(earlier)).where("part > 0").drop("n")


def numbered_rows(scan: DataFrame, offsets: DataFrame) -> DataFrame:
    """``scan`` with rows numbered through all parts of their member."""
    joined = scan.join(offsets, PART, "left")
    return joined.withColumn("row", F.col("row") + F.coalesce("before", F.lit(0))).select(*scan.columns)
