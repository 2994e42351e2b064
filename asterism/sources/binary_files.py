"""Binary file I/O for Spark tasks, on any file system that PyArrow supports.

Every task attempt writes to a unique file name, and a file is part of a result only if the manifest
that Spark commits lists it. Retried and speculative tasks therefore cannot corrupt a result.
"""

import shutil
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs


def unique_file_name(stem: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}.{suffix}"


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    file_system, path = _resolve_path(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)


def open_seekable(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_path(location)
    return file_system.open_input_file(path)


def memory_map(location: str) -> np.ndarray:
    """Memory-map a file read-only. A remote file is first copied to a local temporary file."""
    file_system, path = _resolve_path(location)
    if isinstance(file_system, fs.LocalFileSystem):
        return np.memmap(path, mode="r")
    with open_seekable(location) as remote_file, tempfile.TemporaryFile() as local_copy:
        shutil.copyfileobj(remote_file, local_copy)
        local_copy.flush()
        return np.memmap(local_copy, mode="r")


def _resolve_path(location: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path of a Hadoop location, which unlike a URI is not escaped."""
    scheme, _, rest = location.partition(":")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return file_system, f"{root.rstrip('/')}/{path}"
