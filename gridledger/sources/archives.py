"""Export archives as downloaded: ZIP files, taken apart into their members.

Each archive's directory is read once and says where every member lies.  The members leave
that task as they are, still packed, and are then unpacked and parsed side by side, so one
large archive keeps the whole cluster busy.
"""

from __future__ import annotations

import io
import struct
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .._shipping import ship_by_value

ship_by_value(__name__)

MEMBER_SCHEMA = (
    "archive_ord bigint, archive string, export_date date, member_ord bigint, member string, "
    "size bigint, method int, crc bigint, content binary"
)
#: Method of members that can't be unpacked: encrypted, or beyond the end of the file.
DAMAGED = -1
#: Packed bytes that a task hands over at a time.
BATCH_BYTES = 32 << 20


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """ZIP files below ``path`` as ``(archive_id, archive, export_date, content)``.  The date is
    the first one of eight digits in the file name; archives are numbered by date, then name."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{zip,ZIP}").option("recursiveFileLookup", "true").load(path)
    name = F.regexp_extract("path", "[^/]*$", 0)
    dated = files.select("path", name.alias("archive"), F.expr("try_to_date(regexp_extract(path, '([0-9]{8})[^/]*$', 1), 'yyyyMMdd')").alias("export_date"), "content")
    order = dated.select("path", F.row_number().over(Window.orderBy("export_date", "archive", "path")).cast("long").alias("archive_id"))
    return dated.join(order, "path").select("archive_id", "archive", "export_date", "content")


def packed_members(content: bytes):
    """``(name, size, method, crc, packed bytes)`` of each member, in directory order."""
    view = memoryview(content)
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for m in archive.infolist():
            header = view[m.header_offset : m.header_offset + 30]
            packed, method = None, DAMAGED
            if len(header) == 30 and not m.flag_bits & 1:
                start = m.header_offset + 30 + sum(struct.unpack("<HH", header[26:30]))
                if start + m.compress_size <= len(view):
                    packed, method = view[start : start + m.compress_size], m.compress_type
            yield m.filename, m.file_size, method, m.CRC, packed


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of ``archives(archive_id, archive, export_date, content)``, with its
    position in the directory and its packed bytes.  An archive without a readable directory
    gives one row whose ``member`` is NULL."""
    names = [f.split()[0] for f in MEMBER_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.date32(), pa.int64(), pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def scan(batches):
        for archives in batches:
            for archive_id, archive, date, content in zip(*archives.columns):
                own = (archive_id.as_py(), archive.as_py(), date.as_py())
                rows, held = [], 0
                try:
                    for i, member in enumerate(packed_members(content.as_py() or b"")):
                        rows.append((*own, i, *member))
                        held += len(member[-1] or b"")
                        if held > BATCH_BYTES:
                            yield batch(rows)
                            rows, held = [], 0
                except (zipfile.BadZipFile, struct.error, ValueError, NotImplementedError):
                    rows = [(*own, None, None, None, None, None, None)]
                if rows:
                    yield batch(rows)

    columns = archives.select(F.col("archive_id").cast("long"), "archive", "export_date", "content")
    return columns.mapInArrow(scan, MEMBER_SCHEMA)


def unreadable_archives(members: DataFrame) -> DataFrame:
    """``(archive_ord, archive)`` of the archives whose directory could not be read."""
    return members.where(F.col("member").isNull()).select("archive_ord", "archive")
