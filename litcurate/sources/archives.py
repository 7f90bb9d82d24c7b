"""Extract package tar.gz archives into one row per full-text file."""

import gzip
import hashlib
import io
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame

from litcurate.sources.documents import DocumentRejectedError, parse_documents

MEMBER_FIELDS = (
    "member_no int, article_file string, size_bytes long, sha256 string, content binary"
)

_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
    OverflowError,
)
_READ_BUFFER_BYTES = 1 << 16
_MAX_IN_MEMORY_BYTES = 1 << 18


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt header, which `tarfile` would otherwise treat as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(str(error)) from error


def _buffer_if_small(gzip_file: gzip.GzipFile) -> BinaryIO:
    """Buffer a small archive in memory for cheap reads and seeks; stream a large one."""
    head = gzip_file.read(_MAX_IN_MEMORY_BYTES)
    if len(head) < _MAX_IN_MEMORY_BYTES:
        return io.BytesIO(head)
    gzip_file.seek(0)
    return gzip_file


def _read_member(archive: tarfile.TarFile, member: tarfile.TarInfo) -> bytes:
    if member.issparse() or member.size <= 0 or member.size > _MAX_IN_MEMORY_BYTES:
        return archive.extractfile(member).read()
    archive.fileobj.seek(member.offset_data)
    content = archive.fileobj.read(member.size)
    if len(content) < member.size:
        raise tarfile.ReadError("unexpected end of data")
    return content


def _iter_regular_files(
    stream: BinaryIO, read: bool = False
) -> Iterator[tuple[str, bytes | None]]:
    try:
        with gzip.GzipFile(fileobj=stream, mode="rb") as gzip_file:
            source = _buffer_if_small(gzip_file)
            archive = tarfile.TarFile(
                fileobj=source,
                tarinfo=_StrictTarInfo,
                encoding="utf-8",
                errors="replace",
            )
            for member in filter(tarfile.TarInfo.isreg, iter(archive.next, None)):
                yield member.name, _read_member(archive, member) if read else None
                archive.members.clear()
            # Read to EOF to verify the checksum at the end of the gzip stream.
            while gzip_file.read(_READ_BUFFER_BYTES):
                pass
    except _CORRUPT_ARCHIVE_ERRORS as error:
        raise DocumentRejectedError from error


def _members(stream: BinaryIO, with_content: bool) -> Iterator[tuple]:
    for member_no, (name, content) in enumerate(
        _iter_regular_files(stream, read=True), start=1
    ):
        digest = hashlib.sha256(content).hexdigest()
        yield member_no, name, len(content), digest, content if with_content else None


def parse_archives(
    packages: DataFrame,
    keep: Sequence[str] = ("manifest_name", "grp"),
    with_content: bool = True,
) -> DataFrame:
    """Return one verdict per archive and one record per regular file, numbered in archive order.

    An archive that cannot be read completely produces no members. If `with_content` is false,
    tasks emit only member names, sizes and digests.
    """
    parser = partial(_members, with_content=with_content)
    return parse_documents(
        packages,
        "archive_bytes",
        parser,
        MEMBER_FIELDS,
        keep,
        validator=_iter_regular_files,
    )
