"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession

# These file systems expose partially written files to readers. Object stores expose a file only once it is complete.
_SCHEMES_WITH_PARTIAL_FILES = ("file", "hdfs", "viewfs", "abfs", "abfss")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to ``target``, which must not already exist."""
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot move {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def count_files(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries in a folder whose names match a glob pattern."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    return len(
        filesystem.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
    )


def byte_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files in a folder and its subfolders."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, such as a report. See :func:`write_bytes`."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so that readers see either the old or the new content in full."""
    filesystem, target_path = _get_filesystem_and_path(spark, path)
    scheme = filesystem.getUri().getScheme()
    if scheme not in _SCHEMES_WITH_PARTIAL_FILES:
        _fill(filesystem.create(target_path, True), content)
        return
    if scheme == "file":
        # Bypass local checksums: the sidecar file cannot be renamed atomically with the data file.
        filesystem = filesystem.getRawFileSystem()
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    )
    _fill(filesystem.create(temp_path, False), content)
    if not filesystem.rename(temp_path, target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(
            filesystem.getUri(), filesystem.getConf()
        ).rename(temp_path, target_path, options)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _fill(stream, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()
