"""File system utilities for operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that the cluster can read.
"""

import uuid

from pyspark.sql import SparkSession


def _hadoop_fs_package(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_fs_package(spark).Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    paths = _hadoop_fs_package(spark).FileUtil.stat2Paths(file_system.listStatus(path))
    # Concatenate in the JVM: one Py4J call per entry would be slow for a table with many commits.
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in joined.split("\0") if entry)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any application."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the :func:`qualified` path as a percent-encoded URI, for non-Spark readers."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file, failing if it already exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a small file atomically. Fail if it already exists, unless ``replace`` is set."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    create_file(spark, temp_path, text.encode())
    rename(spark, temp_path, path, replace)


def rename(
    spark: SparkSession, source: str, target: str, replace: bool = False
) -> None:
    """Rename a file or folder. With ``replace``, overwrite an existing ``target`` file."""
    hadoop_fs = _hadoop_fs_package(spark)
    file_system, target_path = _get_filesystem_and_path(spark, target)
    source_path = hadoop_fs.Path(source)
    target_exists = file_system.exists(target_path)
    if replace and target_exists:
        options = spark.sparkContext._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source_path, target_path, options)
    elif target_exists or not file_system.rename(source_path, target_path):
        raise OSError(f"Could not rename {source} to {target}.")


class TemporaryFolder:
    """A randomly named temporary folder, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._file_system, self._made = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._made)
        self._file_system.deleteOnExit(self._made)

    def remove(self) -> None:
        """Remove the folder now."""
        self._file_system.delete(self._made, True)
        self._file_system.cancelDeleteOnExit(self._made)
