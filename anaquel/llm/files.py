"""Binary file I/O on shared storage, for tasks that need more than Spark's readers and writers offer."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access, so that ``read_at(length, offset)`` fetches only the requested bytes."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_whole(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks leave no partial file at `uri`."""
    filesystem, path = _resolve_filesystem(uri)
    directory, _, name = path.rpartition("/")
    filesystem.create_dir(directory)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
