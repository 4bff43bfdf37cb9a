"""Batch and stream readers for the landed tables of a data folder.

Every table is one Parquet dataset ``<folder>/<name>.parquet``.  Readers only
declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Landed tables of the shop.
STARTUP_LOG = "startup_log"
EVENT_LOG = "event_log"
CDC_ENTRY = "cdc_entry"
SEARCH_REQUEST = "search_request"
SEARCH_DICT = "search_dict"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


# Landed files that one micro-batch takes at most, so a backlog is worked off in steps.
FILES_PER_BATCH = 256


def stream_of(spark: SparkSession, source: str | DataFrame, name: str) -> DataFrame:
    """A job's input: a stream in the landed table's shape as it is, or the table in a folder."""
    return source if isinstance(source, DataFrame) else read_table_stream(spark, source, name)


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH
) -> DataFrame:
    """Streaming scan of one landed table.

    A landed table is either a folder of Parquet files, read as new files
    arrive, or a single file.  The file source needs a folder, so a single
    file is read through its parent folder with a name filter.
    """
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jvm_path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
