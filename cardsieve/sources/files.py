"""Path and small-file utilities for any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            getattr(spark._jvm, "org.apache.commons.io.IOUtils").toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def staging_path(path: str) -> str:
    """Return a unique staging path in the same directory, hidden from readers by its underscore prefix."""
    return f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the staged ``draft`` to ``path`` so readers never see a partial write. ``path`` must not exist."""
    fs, target = _get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_get_fs_and_path(spark, draft)[1], target):
        raise FileExistsError(f"{path} has been written by someone else")


def publish_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    temp_path = staging_path(path)
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    publish(spark, temp_path, path)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    publish_bytes(spark, path, text.encode())


def require_safe_target(rows: DataFrame, path: str, mode: str) -> None:
    """Reject two kinds of write that cause silent data loss on plain files.

    Overwriting a source directory of ``rows`` deletes the input before it is read. Appending to the
    output directory of a streaming file sink adds files that are invisible to readers.
    """
    spark = rows.sparkSession
    if mode == "overwrite":
        target = urlparse(qualify_path(spark, path))
        for source in map(urlparse, rows.inputFiles()):
            if (
                source.netloc == target.netloc
                and f"{unquote(source.path)}/".startswith(f"{target.path}/")
            ):
                raise ValueError(
                    f"cannot overwrite {path}: the rows to write are read from it"
                )
    elif exists(spark, f"{path}/_spark_metadata"):
        raise ValueError(f"cannot append to {path}: it belongs to a stream")
