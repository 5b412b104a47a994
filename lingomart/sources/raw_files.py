"""Byte-level file I/O inside tasks, where Spark's readers and writers are unavailable.

Files are addressed by URI and opened through PyArrow, which must support their file system.
"""

import posixpath
import re
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = _resolve_uri(uri)
    return file_system.open_input_file(path)


def list_files(uri: str) -> list[str]:
    """List a single file, or a folder's files recursively, skipping those Spark treats as hidden."""
    file_system, root = _resolve_uri(uri)
    if file_system.get_file_info(root).is_file:
        return [uri]
    entries = file_system.get_file_info(
        FileSelector(root, allow_not_found=True, recursive=True)
    )
    paths = sorted(entry.path.removeprefix(root) for entry in entries if entry.is_file)
    return [uri + quote(path) for path in paths if not re.search("/[._]", path)]


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to ``uri`` on success."""
    file_system, target_path = _resolve_uri(uri)
    folder = posixpath.dirname(target_path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}")
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, target_path)


def concatenate_files(header: bytes, folder_uri: str, target_uri: str) -> None:
    """Concatenate ``header`` and all files in a folder into a single file."""
    with replacing(target_uri) as target:
        target.write(header)
        for uri in list_files(folder_uri):
            with open_file(uri) as part_file:
                shutil.copyfileobj(part_file, target, 2**23)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))
