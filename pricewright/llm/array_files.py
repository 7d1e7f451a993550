"""Read and write named NumPy arrays as Arrow files on storage shared by all executors."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write ``arrays`` to an Arrow file atomically, so retried or concurrent task attempts are safe."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(os.path.dirname(path))
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    temp_path = f"{path}.{uuid4().hex}.pending"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Local files are memory-mapped; others are fetched once."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.column_names}


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, translating schemes that Spark names differently."""
    path = re.sub("^file:(//)?", "", uri)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
