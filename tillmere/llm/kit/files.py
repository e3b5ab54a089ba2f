"""Shared storage I/O for Spark tasks, used for model shards, archives and archive indexes."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tillmere.sources import storage


@dataclass(frozen=True)
class SharedFolder:
    uri: str

    def write(self, name: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temp file unique to this attempt, then rename it so readers never see a partial file."""
        file_system, temp_path = self._locate(f".{uuid.uuid4().hex}.partial")
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        file_system.move(temp_path, self._locate(name)[1])

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads, memory-mapping it if the folder is mounted locally."""
        file_system, path = self._locate(name)
        return (
            pa.memory_map(path)
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file(path)
        )

    def write_arrays(self, name: str, arrays: dict[str, np.ndarray]) -> None:
        table = pa.table(
            {
                key: pa.LargeListArray.from_arrays([0, len(array)], array)
                for key, array in arrays.items()
            }
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_table(table)
        self.write(name, [sink.getvalue()])

    def map_arrays(self, name: str) -> dict[str, np.ndarray]:
        """Load arrays saved by `write_arrays` as zero-copy views of the memory-mapped file or downloaded buffer."""
        batch = pa.ipc.open_file(self.open(name)).get_batch(0)
        return {key: batch[key].values.to_numpy() for key in batch.schema.names}

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return file_system, f"{root.rstrip('/')}/{name}"


def open_folder(spark: SparkSession, path: str) -> SharedFolder:
    return SharedFolder(storage.qualified_uri(spark, path))


def create_folder(spark: SparkSession, path: str) -> SharedFolder:
    storage.make_folder(spark, path)
    return open_folder(spark, path)
