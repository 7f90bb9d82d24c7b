"""Tests that small archives (read in memory) and large ones (streamed) behave identically.

All archives, including the corrupt ones, are synthetic.
"""

import gzip
import io
import tarfile
from unittest.mock import patch

import pytest

from litcurate.sources import archives
from litcurate.sources.documents import DocumentRejectedError
from tests.odd_rows import tar, tar_gz


def unpack_archive(archive):
    return list(archives._iter_regular_files(io.BytesIO(archive), read=True))


def test_small_archive_is_decompressed_at_once_regardless_of_member_count():
    members = [(f"{n}.xml", b"x" * n) for n in range(100)]
    with patch.object(
        gzip.GzipFile, "read", autospec=True, side_effect=gzip.GzipFile.read
    ) as read:
        assert unpack_archive(tar_gz(*members)) == members
    assert read.call_count <= 2


@pytest.mark.parametrize("size", [700, 1 << 20])
def test_archives_of_any_size_are_fully_read_or_rejected(size):
    files = [("é" * 200, b"x" * size), ("empty.xml", b""), ("last.xml", b"the end")]
    tar_bytes = tar(("folder", None), ("link", "last.xml"), *files)
    assert unpack_archive(gzip.compress(tar_bytes)) == files
    assert (
        unpack_archive(gzip.compress(tar_bytes[:900]) + gzip.compress(tar_bytes[900:]))
        == files
    )

    offset = tar_bytes.index(b"the end")
    corrupt_archives = [
        gzip.compress(tar_bytes)[:-3],
        gzip.compress(tar_bytes[: offset + 3]),
    ]
    for member_type in (tarfile.REGTYPE, b"Z"):
        oversized = tarfile.TarInfo("endless")
        oversized.type, oversized.size = member_type, 1 << 70
        corrupt_archives.append(
            gzip.compress(
                tar_bytes[: offset + 512] + oversized.tobuf(tarfile.GNU_FORMAT)
            )
        )
    for archive in corrupt_archives:
        with pytest.raises(DocumentRejectedError):
            unpack_archive(archive)
