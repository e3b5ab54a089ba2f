"""Executor-side operations on a single file or folder.

Spark has no sink for whole files, and its binary source skips empty and hidden files and is limited to
2 GiB, so these helpers stream bytes through Arrow's file systems. The module is pickled by value for
the executors and must not import anything else from this package.
"""

import hashlib
import io
import posixpath
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs

CHUNK_BYTES = 4 << 20
RESULT_BATCH_ROWS = 10_000

# Staging folders hold the uncommitted files of an in-progress write, so they are excluded from listings.
STAGING_PREFIX = "_landing-"
_STAGING_FOLDER = re.compile(f"{STAGING_PREFIX}[0-9a-f]{{32}}")


class FileTree:
    """The files under a root URI, addressed by their literal relative paths."""

    def __init__(self, uri: str):
        self.file_system, root = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self.root = root.rstrip("/")

    def children(self, folder: str) -> list[fs.FileInfo]:
        return self.file_system.get_file_info(fs.FileSelector(f"{self.root}/{folder}"))

    def stat(self, path: str) -> tuple[int | None, int | None]:
        """Return a file's size and modification time in nanoseconds, or `(None, None)` if there is no such file."""
        info = self.file_system.get_file_info(f"{self.root}/{path}")
        return (info.size, info.mtime_ns) if info.is_file else (None, None)

    def move(self, path: str, new_path: str) -> None:
        self.file_system.create_dir(posixpath.dirname(f"{self.root}/{new_path}"))
        self.file_system.move(f"{self.root}/{path}", f"{self.root}/{new_path}")

    def open(self, path: str) -> pa.NativeFile:
        return self.file_system.open_input_stream(
            f"{self.root}/{path}", compression=None
        )

    def chunks(self, path: str) -> Iterator[bytes]:
        with self.open(path) as stream:
            while chunk := stream.read(CHUNK_BYTES):
                yield chunk

    def first_line(self, path: str) -> str | None:
        """Return the first non-blank line of a text file without reading the rest."""
        with io.TextIOWrapper(
            self.open(path), encoding="utf-8-sig", errors="replace"
        ) as stream:
            return next(
                (line.removesuffix("\n") for line in stream if line.strip(" \n")), None
            )

    def fingerprint(self, path: str) -> dict:
        digest, size = hashlib.sha256(), 0
        for chunk in self.chunks(path):
            digest.update(chunk)
            size += len(chunk)
        return {"size": size, "sha256": digest.hexdigest()}

    def store(self, path: str, chunks: Iterable[bytes]) -> None:
        """Write to a hidden temporary file and rename it, so that readers never see a partial write.

        The temporary name is derived from the path, so a retry overwrites any file left by a lost executor.
        """
        target = f"{self.root}/{path}"
        folder = posixpath.dirname(target)
        temp_path = (
            f"{folder}/.{hashlib.sha256(path.encode()).hexdigest()[:32]}.partial"
        )
        self.file_system.create_dir(folder)
        stream = self.file_system.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
            self.file_system.move(temp_path, target)
        except OSError:
            with suppress(OSError):
                self.file_system.delete_file(temp_path)
            raise


def for_each_row(
    task: Callable[..., Iterator[dict]], roots: list[str], schema: pa.Schema
) -> Callable:
    """Build a `mapInArrow` function that calls `task` with a `FileTree` per root and each row's columns as kwargs."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [FileTree(root) for root in roots]
        results = (
            result
            for batch in batches
            for row in batch.to_pylist()
            for result in task(*trees, **row)
        )
        while rows := list(islice(results, RESULT_BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return process_batches


def walk(tree: FileTree, relative_path: str, folder_budget: int) -> Iterator[dict]:
    """List files breadth-first in up to `folder_budget` folders, then yield the pending folders without a size."""
    pending_folders = deque([relative_path])
    while pending_folders and folder_budget:
        folder, folder_budget = pending_folders.popleft(), folder_budget - 1
        for child in tree.children(folder):
            path = posixpath.join(folder, child.base_name)
            if child.is_file:
                yield {"relative_path": path, "size": child.size}
            elif child.type == fs.FileType.Directory and not _STAGING_FOLDER.fullmatch(
                child.base_name
            ):
                pending_folders.append(path)
    yield from ({"relative_path": folder} for folder in pending_folders)


def upload(
    target: FileTree, relative_path: str, file_bytes: bytes, upload_count: int
) -> Iterator[dict]:
    yield {
        **_store_file(target, relative_path, [file_bytes], "uploaded"),
        "upload_count": upload_count,
    }


def copy(
    source: FileTree, target: FileTree, relative_path: str, status: str = "copied"
) -> Iterator[dict]:
    try:
        _, mtime = source.stat(relative_path)
    except OSError as error:
        yield _failure_outcome(relative_path, error)
    else:
        yield {
            **_store_file(target, relative_path, source.chunks(relative_path), status),
            "source_modified": mtime,
        }


def sync(
    source: FileTree,
    target: FileTree,
    relative_path: str,
    size: int | None,
    sha256: str | None,
    source_modified: int | None,
    target_modified: int | None,
) -> Iterator[dict]:
    """Copy a file unless the target is identical. The size, checksum and mtimes come from the previous run.

    Checksums are compared only if the sizes match, and a file is rehashed only if its size or mtime has changed.
    """

    def get_fingerprint(
        tree: FileTree, current_stat: tuple, previous_mtime: int | None
    ) -> dict:
        is_unchanged = previous_mtime is not None and current_stat == (
            size,
            previous_mtime,
        )
        return (
            {"size": size, "sha256": sha256}
            if is_unchanged
            else tree.fingerprint(relative_path)
        )

    try:
        source_stat = source.stat(relative_path)
        target_stat = target.stat(relative_path)
        if source_stat[0] == target_stat[0]:
            target_fingerprint = get_fingerprint(target, target_stat, target_modified)
            if target_fingerprint == get_fingerprint(
                source, source_stat, source_modified
            ):
                mtimes = {
                    "source_modified": source_stat[1],
                    "target_modified": target_stat[1],
                }
                yield {
                    "relative_path": relative_path,
                    "status": "unchanged",
                    **target_fingerprint,
                    **mtimes,
                }
                return
    except OSError as error:
        yield _failure_outcome(relative_path, error)
        return
    yield from copy(
        source, target, relative_path, "added" if target_stat[0] is None else "replaced"
    )


def make_way(tree: FileTree, relative_path: str) -> Iterator[dict]:
    """Free a path for a folder by moving any conflicting file into a hidden sibling folder."""
    if tree.stat(relative_path)[0] is not None:
        folder, name = posixpath.split(relative_path)
        tree.move(
            relative_path,
            posixpath.join(folder, f".superseded-{uuid.uuid4().hex}", name),
        )
        yield {"relative_path": relative_path}


def land(tree: FileTree, staging: str, folder: str) -> Iterator[dict]:
    """Move the completed files in a staged folder to the corresponding destination folder."""
    for child in tree.children(f"{staging}/{folder}"):
        if not child.base_name.startswith("."):
            tree.move(
                f"{staging}/{folder}/{child.base_name}", f"{folder}/{child.base_name}"
            )
            yield {"relative_path": f"{folder}/{child.base_name}"}


def publish_parts(
    source: FileTree, target: FileTree, relative_path: str
) -> Iterator[dict]:
    """Concatenate an output folder's part files, in name order, into a single file."""
    parts = sorted(
        child.base_name
        for child in source.children("")
        if child.base_name.startswith("part-")
    )
    target.store(
        relative_path, (chunk for part in parts for chunk in source.chunks(part))
    )
    yield {"relative_path": relative_path}


def checksum(tree: FileTree, source_file: str) -> Iterator[dict]:
    yield {"source_file": source_file, **tree.fingerprint(source_file)}


def header(tree: FileTree, source_file: str) -> Iterator[dict]:
    yield {"source_file": source_file, "text": tree.first_line(source_file)}


def make_header_lookup(root: str) -> Callable[[pa.Array], pa.Array]:
    """Build an Arrow function that maps file paths to their headers, reading each header once per batch."""

    def lookup_headers(paths: pa.Array) -> pa.Array:
        tree = FileTree(root)
        encoded_paths = paths.dictionary_encode()
        headers = [
            tree.first_line(path) for path in encoded_paths.dictionary.to_pylist()
        ]
        return pa.array(headers, pa.string()).take(encoded_paths.indices)

    return lookup_headers


def _store_file(
    target: FileTree, path: str, chunks: Iterable[bytes], status: str
) -> dict:
    try:
        target.store(path, chunks)
        _, mtime = target.stat(path)
        return {
            "relative_path": path,
            "status": status,
            "target_modified": mtime,
            **target.fingerprint(path),
        }
    except (OSError, pa.ArrowInvalid) as error:
        return _failure_outcome(path, error)


def _failure_outcome(path: str, error: Exception) -> dict:
    return {"relative_path": path, "status": "failed", "error": str(error)}
