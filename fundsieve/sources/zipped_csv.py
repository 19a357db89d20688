"""Streaming reader, run inside tasks, for the feed format: Latin-1, ``;``-delimited CSV in a ZIP.

Spark's CSV source cannot read ZIP archives, and none of its parse modes keeps short records while
rejecting those with extra fields or stray quotes. This step therefore uses the standard library's
CSV reader in strict mode.
"""

import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from fnmatch import fnmatchcase
from typing import IO, NamedTuple

LOADED = "loaded"

# Maximum field length, in characters.
FIELD_SIZE_LIMIT = 131_072

# All exceptions that zipfile and its decompressors raise for corrupt or unsupported input.
_CORRUPTION_ERRORS = (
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

# Members up to this size are decompressed once, into memory. Larger ones are streamed twice.
_HELD_BYTES = 64 << 20


class StorageError(Exception):
    """A storage I/O failure, not a corrupt archive. Must fail the task so that Spark retries it."""


class _StorageFileWrapper:
    """File wrapper that raises ``StorageError`` so read errors are not mistaken for corruption."""

    def __init__(self, file: IO[bytes]):
        self._file = file

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(f"Could not read an archive: {error}") from error

    def __getattr__(self, name: str):
        return getattr(self._file, name)


class RejectedRecord(NamedTuple):
    """A malformed record, with its starting line, rejection reason and number of lines consumed."""

    line_no: int
    reason: str
    n_lines: int
    first_line: str


class ArchiveMember(NamedTuple):
    """A selected file in an archive. The other fields are set only if ``status`` is ``LOADED``."""

    status: str
    member_no: int | None = None
    member_name: str | None = None
    is_first: bool | None = None
    header: list[str] | None = None
    records: Iterable[list[str] | RejectedRecord] = ()


def read_members(file: IO[bytes], pattern: str | None) -> Iterator[ArchiveMember]:
    """Yield the members matching a case-insensitive glob, or the first CSV if no pattern is given.

    If the archive is unreadable or has no matching member, yield one entry with a failure status.
    """
    try:
        archive = zipfile.ZipFile(_StorageFileWrapper(file))
    except _CORRUPTION_ERRORS:
        yield ArchiveMember("bad_zip")
        return
    matches = [
        (member_no, info)
        for member_no, info in enumerate(archive.infolist(), start=1)
        if fnmatchcase(info.filename.lower(), (pattern or "*.csv").lower())
    ]
    if not matches:
        yield ArchiveMember("no_csv")
    for member_no, info in matches if pattern else matches[:1]:
        if (content := _open_verified(archive, info)) is None:
            yield ArchiveMember("bad_zip")
            continue
        records = _read_records(content)
        header = next(records, None)
        if isinstance(header, list):
            yield ArchiveMember(
                LOADED,
                member_no,
                info.filename,
                member_no == matches[0][0],
                header,
                records,
            )
        else:
            yield ArchiveMember("empty_csv")


def _open_verified(archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> IO[bytes] | None:
    """Open a member after verifying its checksum, or return ``None`` if it is corrupt.

    The checksum is only validated at EOF, so read the whole member first to avoid emitting any
    rows from a corrupt one.
    """
    try:
        with archive.open(info) as member:
            if info.file_size <= _HELD_BYTES:
                return io.BytesIO(member.read(_HELD_BYTES + 1))
            while member.read(1 << 20):
                pass
    except _CORRUPTION_ERRORS:
        return None
    return archive.open(info)


def _read_records(member: IO[bytes]) -> Iterator[list[str] | RejectedRecord]:
    """Yield the header, then each record or ``RejectedRecord``, continuing past malformed lines."""
    first_line = None

    def iter_lines() -> Iterator[str]:
        nonlocal first_line
        for line in io.TextIOWrapper(member, encoding="latin-1", newline=""):
            first_line = first_line or line
            yield line

    csv.field_size_limit(FIELD_SIZE_LIMIT)
    reader = csv.reader(iter_lines(), delimiter=";", strict=True)
    n_columns = 0
    while True:
        first_line, lines_before = None, reader.line_num
        try:
            fields = next(reader)
        except StopIteration:
            return
        except csv.Error as error:
            reason = "field_too_long" if "field limit" in str(error) else "bad_quote"
        else:
            n_columns = n_columns or len(fields)
            if len(fields) <= n_columns:
                if fields:
                    yield fields
                continue
            reason = "too_many_fields"
        n_lines = reader.line_num - lines_before
        yield RejectedRecord(
            lines_before + 1, reason, n_lines, first_line.rstrip("\r\n")
        )
