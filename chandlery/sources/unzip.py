"""Decompress zip archives inside Spark tasks. This is the only step of archive loading that needs Python.

Text is returned in blocks of complete lines, which Spark then splits and parses.
"""

import io
import lzma
import struct
import zipfile
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.schemas import BOOLEAN, INT, LONG, TEXT, record

BLOCK_BYTES = 256 * 1024
_BATCH_BYTES = 16 * 1024 * 1024

_UNZIP_SCHEMA = record(
    intact=BOOLEAN,
    members=INT,
    csv_members=INT,
    csv_bytes=LONG,
    member_no=INT,
    member_name=TEXT,
    first_line_no=INT,
    field_count=INT,
    text=TEXT,
)

# Exceptions raised by zipfile and its codecs for truncated, corrupt, encrypted or unsupported content.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def unzip(
    archives: DataFrame, with_text: bool = True, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Extract the zip files in the ``content`` column, passing all other columns through to every output row.

    Each archive produces one summary row with a null ``member_no``. It is ``intact`` if the zip file is complete
    and all ``.csv`` members have valid checksums, in which case ``members``, ``csv_members`` and ``csv_bytes``
    are populated. With ``with_text``, each CSV member of an intact archive also produces one or more rows
    containing a block of ``text``, the block's ``first_line_no``, and the ``field_count`` of the member's
    first non-empty line. Members are streamed, so they do not need to fit in memory.
    """
    schema = StructType(archives.drop("content").schema.fields + _UNZIP_SCHEMA.fields)
    arrow_schema = to_arrow_schema(_UNZIP_SCHEMA)

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def validate_archive(content):
        """Return the open archive, its numbered CSV members and their total size, or None if it is corrupt."""
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            entries = enumerate(archive.infolist(), start=1)
            csv_members = [
                (member_no, member)
                for member_no, member in entries
                if member.filename.endswith(".csv")
            ]
            csv_bytes = 0
            for _, member in csv_members:
                with archive.open(member) as stream:
                    while chunk := stream.read(block_bytes):
                        csv_bytes += len(chunk)
        except _CORRUPT_ARCHIVE_ERRORS:
            return None
        return archive, csv_members, csv_bytes

    def iter_text_blocks(stream):
        line_no, field_count = 1, None
        while True:
            text = (stream.read(block_bytes) + stream.readline()).replace(
                b"\r\n", b"\n"
            )
            if field_count is None and (
                first_line := text.lstrip(b"\n").partition(b"\n")[0]
            ):
                field_count = first_line.count(b";") + 1
            yield {
                "first_line_no": line_no,
                "field_count": field_count,
                "text": text.decode(errors="replace"),
            }
            line_no += text.count(b"\n")
            if not stream.peek(1):
                return

    def iter_archive_rows(content):
        validated = validate_archive(content)
        if validated is None:
            yield {"intact": False}
            return
        archive, csv_members, csv_bytes = validated
        yield {
            "intact": True,
            "members": len(archive.infolist()),
            "csv_members": len(csv_members),
            "csv_bytes": csv_bytes,
        }
        for member_no, member in csv_members if with_text else ():
            with archive.open(member) as stream:
                for block in iter_text_blocks(stream):
                    yield {
                        "member_no": member_no,
                        "member_name": member.filename,
                        **block,
                    }

    def build_record_batch(source_batch, source_indices, rows):
        passthrough = source_batch.drop_columns("content").take(source_indices)
        extracted = pa.RecordBatch.from_pylist(rows, schema=arrow_schema)
        return pa.RecordBatch.from_arrays(
            passthrough.columns + extracted.columns, names=schema.names
        )

    def unzip_batches(batches):
        for batch in batches:
            source_indices, rows, buffered_size = [], [], 0
            for source_index, content in enumerate(batch.column("content")):
                for row in iter_archive_rows(content.as_py()):
                    source_indices.append(source_index)
                    rows.append(row)
                    buffered_size += len(row.get("text", ""))
                    if buffered_size >= _BATCH_BYTES:
                        yield build_record_batch(batch, source_indices, rows)
                        source_indices, rows, buffered_size = [], [], 0
            if rows:
                yield build_record_batch(batch, source_indices, rows)

    return archives.mapInArrow(unzip_batches, schema)
