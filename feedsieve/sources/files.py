"""Helpers to list and copy files on Spark's configured file system. None of them deletes files."""

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def build_glob_alternation(names: Iterable[object]) -> str:
    """Build a glob that matches any of the given names or dates, which are not escaped."""
    return "{" + ",".join(map(str, names)) + "}"


def list_matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List files and directories matching a glob. Returns ``[]`` if the parent does not exist."""
    fs, glob_path = resolve(spark, pattern)
    statuses = fs.globStatus(glob_path)
    if not statuses:
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = _java_class(
        spark, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory, or 0 if the path does not exist."""
    fs, hadoop_path = resolve(spark, path)
    if not fs.exists(hadoop_path):
        return 0
    return fs.getContentSummary(hadoop_path).getLength()


def copy_to_dirs(spark: SparkSession, file: str, target_dirs: Iterable[str]) -> None:
    """Copy a small file into each target directory, preserving its name."""
    fs, source = resolve(spark, file)
    with closing(fs.open(source)) as stream:
        content = stream.readAllBytes()
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    for target_dir in target_dirs:
        with closing(
            fs.create(path_class(target_dir, source.getName()), False)
        ) as stream:
            stream.write(content)


def resolve(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
