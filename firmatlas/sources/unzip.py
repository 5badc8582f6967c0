"""Decompress ZIP members into byte blocks, the only ingestion step that requires Python.

These functions run in Spark tasks on Arrow batches of landed files. Memory use is bounded
regardless of member size, and each member is decompressed at most once. Spark handles decoding
and splitting the blocks.
"""

import io
import logging
import lzma
import re
import sys
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from firmatlas.sources.files import open_file
from firmatlas.sources.schemas import KIND_BY_NAME_SUBSTRING, UNKNOWN_KIND

# Pickle this module by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 64 << 10
BLOCKS_PER_BATCH = 128
# Number of trailing bytes to search first for a block's last record boundary.
TAIL_BYTES = 1 << 10
# Far larger than any valid record. Stops an unclosed quote from consuming the rest of the file.
MOST_RECORD_BYTES = 4 << 20
UNKNOWN_NAME = "its name fits no table"

MEMBER = pa.struct(
    [("member", pa.string()), ("kind", pa.string()), ("unpacked_bytes", pa.int64())]
)
DIRECTORY_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("packed_bytes", pa.int64()),
        ("entries", pa.list_(MEMBER)),
    ]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("folder", pa.string()),
        ("file_name", pa.string()),
        ("member", pa.string()),
        ("kind", pa.string()),
        ("member_no", pa.int32()),
        ("block_no", pa.int64()),
        ("block", pa.binary()),
        ("fault", pa.string()),
    ]
)

# A field is quoted only if its first character is a quote. LF or CRLF terminates a record only
# outside a quoted field.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"?+)?+[^;\r\n]*+(?:\r(?!\n)[^;\r\n]*+)*+'
# Matches a quote that closes a quoted field or ends an unquoted one. The text after it is always
# outside quotes, so field-by-field matching can start from the last such quote on the line.
_LAST_QUOTE = r'[^";\n]"(?=[;\r\n])'
RECORD = rf"(?:[^\n]*{_LAST_QUOTE})?+{FIELD}(?:;{FIELD})*+"

_LAST_QUOTE_OF_FIELD = re.compile(_LAST_QUOTE.encode())
_ENDED_RECORDS = re.compile(rf"(?:{RECORD}\r?\n)++".encode())

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
_ARCHIVE_FAULTS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class CorruptArchiveError(Exception):
    """Raised when a file with an archive extension cannot be loaded."""


def infer_kind(member: str) -> str:
    """Infer an archive member's table from its base name, ignoring case."""
    base_name = member.rpartition("/")[2].lower()
    matches = (
        kind
        for substring, kind in KIND_BY_NAME_SUBSTRING.items()
        if substring in base_name
    )
    return next(matches, UNKNOWN_KIND)


def list_members(
    batches: Iterable[pa.RecordBatch], verify: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one row per landed file, with null entries if it has no readable ZIP directory.

    If ``verify`` is set, all checksums must also be valid. Otherwise, nothing is decompressed.
    """
    for batch in batches:
        rows = [
            file | {"entries": _read_entries(file, content, verify)}
            for file, content in _iter_files(batch)
        ]
        yield pa.RecordBatch.from_pylist(rows, DIRECTORY_SCHEMA)


def cut_into_blocks(
    batches: Iterable[pa.RecordBatch], kinds: Collection[str], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split members of the given kinds into numbered blocks of complete records, one per row.

    Corruption may be detected after some blocks have been emitted. In that case, the archive's last
    row has a ``fault`` and a null kind, so downstream steps can discard those blocks.
    """
    rows = (
        file | block
        for batch in batches
        for file, content in _iter_files(batch)
        for block in _iter_archive_blocks(file, content, kinds, block_bytes)
    )
    for batch_rows in batched(rows, BLOCKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(batch_rows, BLOCK_SCHEMA)


def read_blocks(stream: BinaryIO, block_bytes: int) -> Iterator[bytes]:
    """Yield an entire CSV stream as one or more byte blocks aligned to record boundaries."""
    buffer = stream.read(block_bytes)
    while chunk := stream.read(block_bytes):
        end = _find_last_record_end(buffer)
        if end:
            yield buffer[:end]
        elif len(buffer) > MOST_RECORD_BYTES:
            raise CorruptArchiveError(
                f"a record does not end within {MOST_RECORD_BYTES} bytes"
            )
        else:
            # Double the buffer to keep scan time linear for very large records.
            chunk += stream.read(len(buffer))
        buffer = buffer[end:] + chunk
    yield buffer


def _find_last_record_end(text: bytes) -> int:
    """Return the offset after the last unquoted line break, or 0. Usually scans only the tail."""
    quote_match = _LAST_QUOTE_OF_FIELD.search(text, max(len(text) - TAIL_BYTES, 0))
    records_match = (
        quote_match and _ENDED_RECORDS.match(text, quote_match.end())
    ) or _ENDED_RECORDS.match(text)
    return records_match.end() if records_match else 0


def _read_entries(file: dict, content: pa.Scalar, verify: bool) -> list[tuple] | None:
    if file["file_name"].endswith(".zip"):
        with suppress(CorruptArchiveError), _open_archive(file, content) as archive:
            members = _list_members(archive)
            if verify:
                for member in members:
                    _verify_checksum(archive, member)
            return [(m.filename, infer_kind(m.filename), m.file_size) for m in members]
    return None


def _iter_archive_blocks(
    file: dict, content: pa.Scalar, kinds: Collection[str], block_bytes: int
) -> Iterator[dict]:
    """Yield block rows. Decompress the whole archive if any member matches, otherwise skip it."""
    archive_name = f"{file['folder']}/{file['file_name']}"
    log = logging.getLogger(__name__)
    try:
        with _open_archive(file, content) as archive:
            members = _list_members(archive)
            if not any(infer_kind(member.filename) in kinds for member in members):
                return
            for member_no, member in enumerate(members):
                kind = infer_kind(member.filename)
                metadata = {
                    "member": member.filename,
                    "kind": kind,
                    "member_no": member_no,
                }
                if kind in kinds and kind != UNKNOWN_KIND:
                    with archive.open(member) as stream:
                        for block_no, block in enumerate(
                            read_blocks(stream, block_bytes)
                        ):
                            yield metadata | {"block_no": block_no, "block": block}
                    continue
                _verify_checksum(archive, member)
                if kind in kinds:
                    log.warning(
                        "Skipped member %s/%s: %s",
                        archive_name,
                        member.filename,
                        UNKNOWN_NAME,
                    )
                    yield metadata | {"block_no": 0, "fault": UNKNOWN_NAME}
    except CorruptArchiveError as error:
        log.warning("Skipped archive %s: %s", archive_name, error)
        yield {"block_no": 0, "fault": str(error)}


def _iter_files(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.Scalar]]:
    return zip(batch.drop_columns("content").to_pylist(), batch.column("content"))


@contextmanager
def _open_archive(file: dict, content: pa.Scalar) -> Iterator[zipfile.ZipFile]:
    """Open a landed file as a ZIP. Raise ``CorruptArchiveError`` if a read detects corruption."""
    is_inline = content.is_valid
    with (
        io.BytesIO(content.as_py()) if is_inline else open_file(file["location"])
    ) as source:
        try:
            with zipfile.ZipFile(source) as archive:
                yield archive
        except (*_ARCHIVE_FAULTS, OSError) as error:
            # File system errors do not indicate corruption. Re-raise so Spark retries the task.
            if isinstance(error, OSError) and not is_inline:
                raise
            raise CorruptArchiveError(str(error) or type(error).__name__) from error


def _list_members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    members = [entry for entry in archive.infolist() if not entry.is_dir()]
    for member in members:
        # Seeking to an invalid offset would be mistaken for a file system failure.
        if not 0 <= member.header_offset < archive.start_dir:
            raise CorruptArchiveError(f"{member.filename} lies outside the archive")
    return members


def _verify_checksum(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    """Read a member to EOF so that zipfile validates its checksum."""
    with archive.open(member) as stream:
        while stream.read(BLOCK_BYTES):
            pass
