"""File-system questions about paths, on any file system Spark can reach."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``, sorted; none if it is missing."""
    hadoop_path, fs = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def all_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Path and size of every file under ``path`` at any depth."""
    hadoop_path, fs = _file_system(spark, path)
    files, found = fs.listFiles(hadoop_path, True), []
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen()))
    return found


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files directly under ``source`` into the folder ``target``."""
    folder, fs = _file_system(spark, target)
    fs.mkdirs(folder)
    for name in children(spark, source):
        # Names that begin like this hold no rows.
        if not name.startswith(("_", ".")):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source}/{name}")
            if not fs.rename(path, folder):
                raise OSError(f"could not move {path.toString()} to {target}")
