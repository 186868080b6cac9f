"""File operations that DataFrame writers don't provide, for any file system that Spark supports."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from studyhall.lineage import new_work_dir


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which includes the scheme and is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, for APIs that would interpret it as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find_last_match(spark: SparkSession, folder: str, pattern: str) -> str:
    """Return the lexicographically last path in a folder that matches a glob pattern. A match must exist."""
    fs, glob_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob_path)
    return matches[len(matches) - 1].getPath().toString()


def list_visible_names(spark: SparkSession, path: str) -> Iterator[str]:
    """List the names in a folder, except hidden ones that Spark's readers skip. For a file, list its own name."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[i].getPath().getName() for i in range(len(statuses)))
    return (name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode("utf-8"))


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Fails if the path already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    _move(spark, temp_path, path)


def publish_folder(
    spark: SparkSession, parent: str, name: str, write: Callable[[str], None]
) -> str:
    """Call ``write`` on a staging folder, then move that folder to ``parent/name`` and return its path.

    Nothing is deleted: an existing folder of that name is archived under ``parent/_superseded``. If writing
    or moving the new folder fails, the existing one stays in place.
    """
    target = f"{parent}/{name}"
    versioned_name = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/_drafts/{versioned_name}"
    backup_path = f"{parent}/_superseded/{versioned_name}"
    write(staging_path)
    try:
        if exists(spark, target):
            _move(spark, target, backup_path)
        _move(spark, staging_path, target)
    finally:
        if not exists(spark, target) and exists(spark, backup_path):
            _move(spark, backup_path, target)
    return target


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named temporary folder in shared storage and delete it on exit."""
    path = new_work_dir(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")
