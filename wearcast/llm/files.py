"""Files that tasks write and read themselves, on any file system that PyArrow reaches."""

import uuid
import zlib

import pyarrow as pa
from pyarrow import fs

_GZIP_WBITS = 16 + zlib.MAX_WBITS


def open_for_reading(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def create(path: str) -> pa.NativeFile:
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    return file_system.open_output_stream(location, compression=None, buffer_size=2**20)


def unique_name(suffix: str) -> str:
    """A name that no other attempt of a task uses. A file counts only once a committed table refers to it."""
    return f"{uuid.uuid4().hex}{suffix}"


def append_member(file: pa.NativeFile, data: bytes, level: int = 6) -> tuple[int, int]:
    """Write ``data`` as a gzip member, which can be read on its own, and return its offset and length."""
    return file.tell(), file.write(zlib.compress(data, level, _GZIP_WBITS))


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(f"s3{path[3:]}" if path.startswith("s3a:") else path)
