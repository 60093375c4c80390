"""Batch and streaming readers for the named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from firmrisk.operators.panel import require_columns
from firmrisk.schema import TABLES


def read_table(
    spark: SparkSession, data_dir: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` (a file or folder), dropping undeclared columns unless `all_columns` is set."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    require_columns(df, TABLES[name], f"The table {name}")
    return df if all_columns else df.select(*TABLES[name])


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, including files moved in with an old timestamp."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` as a file stream using its declared schema."""
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in TABLES[name].items()
    )
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    return file_stream(spark, schema, files_per_batch).parquet(
        f"{data_dir}/{name}[.]parquet"
    )
