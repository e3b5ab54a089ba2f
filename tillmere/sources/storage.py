"""Hadoop FileSystem helpers that use the same file systems and credentials as Spark's readers."""

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves `path` to."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's entry names, or an empty list if it does not exist. Intended for folders with few entries."""
    file_system, hadoop_path = _locate(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [status.getPath().getName() for status in statuses]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)


class TemporaryFolder:
    """A new folder that is deleted no later than application exit. The path must not already exist."""

    def __init__(self, spark: SparkSession, path: str):
        self._file_system, self._location = _locate(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    file_system, hadoop_path = _locate(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
