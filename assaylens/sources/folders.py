"""Directory helpers for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def list_empty_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Return the URI and modification time (ms) of each non-hidden zero-byte file. Spark readers skip these files."""
    file_system, pattern = resolve(spark, f"{folder}/[^._]*")
    entries = [
        entry
        for entry in file_system.globStatus(pattern) or []
        if entry.isFile() and not entry.getLen()
    ]
    return [
        (entry.getPath().toString(), entry.getModificationTime()) for entry in entries
    ]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    file_system, marker = resolve(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that creates the ``_SUCCESS`` marker for :func:`is_complete`, regardless of session config."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` as a fully qualified URI, independent of the working directory."""
    file_system, path = resolve(spark, folder)
    return file_system.makeQualified(path).toString()


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
