"""Read input tables from a data directory and write plain Parquet outputs."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, including any columns outside the expected schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored measurements, which have already passed input validation."""
    return read_table(spark, data_dir, "assay_results")


def table_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer that uses Zstandard unless the session configures a Parquet codec."""
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    return rows.write.mode("overwrite").option("compression", codec)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return it read back from storage."""
    table_writer(rows).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
